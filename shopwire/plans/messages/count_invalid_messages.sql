-- uses: parsed_payloads
SELECT count(*) AS messages, count(error) AS invalid_messages,
    count(*) FILTER (error = 'invalid_utf8') AS invalid_utf8,
    count(*) FILTER (error = 'invalid_json') AS invalid_json,
    count(*) FILTER (error = 'not_an_object') AS not_an_object
FROM parsed_payloads WHERE source = 'message'
