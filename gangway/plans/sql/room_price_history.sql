-- uses: extract_offers
WITH seen AS (
    SELECT
        regexp_replace(first_text, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS room,
        try_cast(regexp_extract(second_text, '^\$([0-9]{1,8}(\.[0-9]{1,2})?)$', 1) AS DECIMAL(10, 2)) AS price,
        fetched_at,
        row_number() OVER (ORDER BY fetched_at, page_id, tile) AS place
    FROM extract_offers
    JOIN offer_pages USING (page_id)
    WHERE kind = 'room' AND room <> '' AND price IS NOT NULL
), versions AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY room ORDER BY place) AS version
    FROM (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY room ORDER BY place) AS changed FROM seen)
)
SELECT
    room, version, price,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY room ORDER BY version) AS valid_to,
    count(*) AS observations
FROM versions
GROUP BY room, version, price
