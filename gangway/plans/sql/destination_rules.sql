-- uses: destination_views
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY destination) AS viewers, count(DISTINCT client_id) OVER () AS total
    FROM (SELECT DISTINCT client_id, destination FROM destination_views WHERE client_id IS NOT NULL)
), givens AS (
    SELECT
        client_id, a.destination AS one, b.destination AS two,
        count(*) OVER (PARTITION BY a.destination, b.destination) AS holders
    FROM seen a
    JOIN seen b USING (client_id)
    WHERE a.destination <= b.destination
)
SELECT
    if(one = two, one, one || '&' || two) AS given,
    destination AS suggested,
    count(*) AS baskets,
    count(*) / holders AS confidence,
    count(*) / holders / (viewers / total) AS lift
FROM givens
JOIN seen USING (client_id)
WHERE destination NOT IN (one, two)
GROUP BY one, two, destination, holders, viewers, total
HAVING baskets >= 2 AND baskets * 500 >= total AND baskets * 4 >= holders
