-- uses: type_bookings
SELECT
    uid, b.start_date, card_info.brand AS card_brand, card_info.last4 AS card_last4,
    CASE WHEN regexp_full_match(card_info.expiration_month || '/' || card_info.expiration_year, '(0[1-9]|1[0-2])/\d\d')
        THEN last_day(make_date(2000 + card_info.expiration_year::INTEGER, card_info.expiration_month::INTEGER, 1))
    END AS expires_on,
    CASE WHEN expires_on IS NULL THEN 'unreadable' WHEN expires_on < b.start_date THEN 'expired' ELSE 'ok' END AS status
FROM type_bookings b
JOIN nested_profiles USING (uid)
WHERE b.start_date IS NOT NULL AND card_info IS NOT NULL
