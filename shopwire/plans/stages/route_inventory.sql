-- uses: drop_invalid_messages
SELECT * FROM drop_invalid_messages WHERE event_type = 'inventory'
