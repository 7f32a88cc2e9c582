-- uses: visit_requests
WITH paths AS (
    SELECT list(state ORDER BY ts, request_id) AS path FROM visit_requests GROUP BY client_id, visit
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (SELECT unnest(['start'] || path) AS from_page, unnest(path || ['exit']) AS to_page FROM paths)
GROUP BY from_page, to_page
