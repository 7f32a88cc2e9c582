-- uses: gate_requests, build_links
WITH last_selections AS (
    SELECT uid, request_id, ts, link
    FROM gate_requests
    JOIN build_links USING (request_id)
    WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, request_id DESC) = 1
)
SELECT uid, email, request_id, ts, link
FROM last_selections s
JOIN accounts USING (uid)
WHERE NOT EXISTS (SELECT * FROM passenger_forms f WHERE f.uid = s.uid AND f.ts >= s.ts)
