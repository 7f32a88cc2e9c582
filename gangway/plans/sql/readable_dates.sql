-- Each date text in the tables that names a real day, with that day.
SELECT text, try_strptime(text, '%m/%d/%Y')::DATE AS day
FROM (
    SELECT unnest([patch.start_date, patch.end_date, patch.passenger_one.dob, patch.passenger_two.dob]) AS text
    FROM profile_writes
    UNION SELECT unnest([p1_dob, p2_dob]) FROM passenger_forms
    UNION SELECT unnest([choice, end_date]) FROM menu_entries
)
WHERE regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(day) >= 1
