-- uses: parsed_requests
SELECT
    request_id,
    nullif(query, '') AS uid,
    ts,
    if(uid IS NULL, 'missing_uid', 'issued') AS status,
    (('0x' || md5('42:' || uid || ':' || request_id)[:15])::BIGINT % 10000000 + 1)::INTEGER AS confirmation_number
FROM parsed_requests
WHERE page = 'confirmation.html'
