-- The verdict on each delivery in the backlog.
-- uses: judged_payloads
SELECT * FROM judged_payloads WHERE source = 'message'
