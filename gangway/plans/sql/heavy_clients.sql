SELECT client_id, count(*) AS requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM (SELECT DISTINCT * FROM page_requests WHERE client_id IS NOT NULL)
GROUP BY client_id
QUALIFY requests * 200 >= total_requests
