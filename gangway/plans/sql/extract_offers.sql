-- Simpler than the job, in that it does not expect angle brackets or an id inside an attribute's value.
WITH texts AS (
    SELECT page_id, kind, list_transform(ids, lambda id: regexp_extract_all(
        regexp_replace(html, '(?s)<!--.*?(-->|$)', '<>', 'g'),
        '<[A-Za-z][^<>]*\sid\s*=\s*(?:"' || id || '"|\x27' || id || '\x27)[^<>]*>([^<]*)',
        1
    )) AS lists
    FROM offer_pages, (VALUES ('room', ['roomType', 'roomPrice']), ('sailing', ['StartDate', 'EndDate'])) kinds(kind, ids)
)
SELECT page_id, kind, tile::INTEGER AS tile, lists[1][tile] AS first_text, lists[2][tile] AS second_text
FROM (SELECT *, unnest(generate_series(1, greatest(len(lists[1]), len(lists[2])))) AS tile FROM texts)
