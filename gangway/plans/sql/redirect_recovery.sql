-- uses: gate_requests
SELECT page, count(*) AS redirects, count(*) FILTER (signs_in) AS recovered, recovered / redirects AS recovery_rate
FROM (
    SELECT page, EXISTS (
        SELECT * FROM auth_events a
        WHERE action = 'sign_in' AND a.client_id = r.client_id AND a.ts BETWEEN r.ts AND r.ts + INTERVAL 30 MINUTES
    ) AS signs_in
    FROM gate_requests r
    WHERE decision = 'redirected' AND client_id IS NOT NULL
)
GROUP BY page
