-- Each passenger entered on a form, with the fields that identify them.
-- uses: readable_dates
WITH slots AS (
    SELECT form_id, 1 AS slot, COLUMNS('^p1_(.*)') AS '\1' FROM passenger_forms
    UNION
    SELECT form_id, 2, COLUMNS('^p2_') FROM passenger_forms
)
SELECT
    form_id, slot,
    nullif(lower(trim(first_name, ' ')), '') AS first_name,
    nullif(lower(trim(last_name, ' ')), '') AS last_name,
    nullif(lower(trim(email, ' ')), '') AS email,
    day AS birth_date,
    nullif(regexp_extract(regexp_replace(phone_number, '[^0-9]', '', 'g'), '.{7,}'), '') AS phone
FROM slots
LEFT JOIN readable_dates ON text = dob
WHERE concat(first_name, last_name, dob, city, state, zip, email, phone_number) <> ''
