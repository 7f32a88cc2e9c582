-- uses: booked_seats
WITH people AS (
    SELECT *, lower(trim(p.first_name, ' ')) AS first_name, lower(trim(p.last_name, ' ')) AS last_name
    FROM booked_seats
    WHERE start_date < end_date AND first_name <> '' AND last_name <> ''
)
SELECT
    a.uid, a.slot, birth_date, a.start_date, a.end_date,
    count(DISTINCT b.uid) AS other_accounts, min(b.uid) AS first_other_uid
FROM people a
JOIN people b USING (first_name, last_name, birth_date)
WHERE a.uid <> b.uid AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY ALL
