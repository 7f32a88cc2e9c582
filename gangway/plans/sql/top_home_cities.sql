-- uses: booked_seats
SELECT
    destination,
    (row_number() OVER (PARTITION BY destination ORDER BY count(*) DESC, city, state))::INTEGER AS place,
    city, state,
    count(*) AS passengers,
    count(*) / sum(count(*)) OVER (PARTITION BY destination) AS share
FROM (SELECT destination, lower(trim(p.city, ' ')) AS city, lower(trim(p.state, ' ')) AS state FROM booked_seats)
WHERE destination IS NOT NULL AND city <> '' AND state <> ''
GROUP BY destination, city, state
QUALIFY place <= 5
