-- uses: visit_requests
SELECT
    first(request_id ORDER BY ts, request_id) AS first_request_id,
    client_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
    first(page ORDER BY ts, request_id) AS entry_page,
    last(page ORDER BY ts, request_id) AS exit_page,
    count(DISTINCT destination) FILTER (page = 'dates.html') AS destinations,
    bool_or(state = 'confirmation.html') AS confirmed
FROM visit_requests
GROUP BY client_id, visit
