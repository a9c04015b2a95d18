-- Every poll once, with the reason for rejecting it.
SELECT *,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
        WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(try_cast(body AS JSON), '$.gameData') IS DISTINCT FROM 'OBJECT' THEN 'no_game_data'
    END AS reason
FROM (SELECT DISTINCT * FROM feed_polls)
