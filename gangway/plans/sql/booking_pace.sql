-- uses: priced_history
WITH spans AS (
    SELECT
        *,
        timezone('UTC', ts)::DATE AS opens,
        if(is_current, NULL, greatest(opens, timezone('UTC', closed_at)::DATE)) AS closes
    FROM priced_history
), days AS (
    SELECT DISTINCT destination, start_date, unnest([opens, closes]) AS day FROM spans
)
SELECT
    destination, start_date, day,
    count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(*) FILTER (opens <= day AND (is_current OR closes > day)) AS held,
    coalesce(sum(price) FILTER (opens <= day AND (is_current OR closes > day)), 0)::DECIMAL(20, 2) AS held_value
FROM days
JOIN spans USING (destination, start_date)
WHERE day IS NOT NULL
GROUP BY destination, start_date, day
