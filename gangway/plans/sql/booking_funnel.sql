-- uses: parsed_requests
WITH RECURSIVE steps(step, page) AS (
    VALUES (1, 'destination_departure.html'), (2, 'dates.html'), (3, 'room.html'),
        (4, 'passenger.html'), (5, 'payment.html'), (6, 'confirmation.html')
), hits AS (
    SELECT client_id, step, row_number() OVER (ORDER BY ts, request_id) AS place
    FROM parsed_requests
    JOIN steps USING (page)
), progress AS (
    SELECT client_id, step, min(place) AS place FROM hits WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT h.client_id, h.step, min(h.place)
    FROM progress p
    JOIN hits h ON h.client_id = p.client_id AND h.step = p.step + 1 AND h.place > p.place
    GROUP BY ALL
)
SELECT *, reached / nullif(lag(reached) OVER (ORDER BY step), 0) AS step_rate
FROM (SELECT step, page, count(client_id) AS reached FROM steps LEFT JOIN progress USING (step) GROUP BY ALL)
