-- uses: accepted_movements
SELECT * EXCLUDE (source, message_id), timestamp::DATE AS event_date
FROM accepted_movements WHERE source = 'message'
