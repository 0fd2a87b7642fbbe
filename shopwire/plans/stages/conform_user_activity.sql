-- uses: judged_messages
SELECT message_id, sent['user_id'] AS user_id, sent['activity_type'] AS activity_type,
    sent['ip_address'] AS ip_address, sent['user_agent'] AS user_agent, event_time AS timestamp,
    sent['metadata.session_id'] AS session_id, sent['metadata.platform'] AS platform
FROM judged_messages WHERE event_type = 'user_activity'
