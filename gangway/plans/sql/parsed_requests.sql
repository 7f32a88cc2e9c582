-- Each request once, with the page, the query and the selection of its url.
WITH parts AS (
    SELECT DISTINCT
        *,
        regexp_extract(url, '^(?:[^?#]*/)?([^?#/]*)', 1) AS page,
        regexp_extract(url, '^[^?#]*\?([^#]*)', 1) AS query
    FROM page_requests
)
SELECT
    *,
    nullif(nullif(string_split(query, '&')[1], ''), 'undefined') AS destination,
    nullif(nullif(string_split(query, '&')[2], ''), 'undefined') AS start_date,
    nullif(nullif(string_split(query, '&')[3], ''), 'undefined') AS end_date,
    nullif(nullif(string_split(query, '&')[4], ''), 'undefined') AS room_type,
    nullif(nullif(string_split(query, '&')[5], ''), 'undefined') AS room_price,
    (destination || start_date || end_date || room_type || room_price) IS NOT NULL AS complete
FROM parts
