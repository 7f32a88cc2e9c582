-- uses: extract_offers
WITH tiles AS (
    SELECT
        kind,
        regexp_replace(first_text, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS choice,
        regexp_replace(second_text, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS shown,
        count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM extract_offers
    JOIN offer_pages USING (page_id)
    GROUP BY ALL
)
SELECT
    kind, choice, shown,
    if(kind = 'room', room_price, end_date) AS listed,
    CASE
        WHEN menu_entries.choice IS NULL THEN 'not_on_menu'
        WHEN shown IS DISTINCT FROM listed THEN 'different'
        ELSE 'ok'
    END AS status,
    sightings, first_seen, last_seen
FROM tiles
LEFT JOIN menu_entries USING (kind, choice)
