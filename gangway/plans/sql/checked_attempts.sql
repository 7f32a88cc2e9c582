-- Each payment attempt once, with what the card rules make of it.
SELECT
    *,
    CASE
        WHEN number LIKE '4%' THEN 'visa'
        WHEN number[:2] IN ('34', '37') THEN 'amex'
        WHEN regexp_matches(number, '^5[1-5]')
            OR regexp_extract(number, '^[0-9]{4}') BETWEEN '2221' AND '2720' THEN 'mastercard'
        ELSE 'other'
    END AS brand,
    if(regexp_full_match(number, '[0-9]{4,}'), right(number, 4), NULL) AS last4,
    list_sum(list_transform(
        regexp_extract_all(reverse(number), '[0-9]')::INTEGER[],
        lambda digit, place: if(place % 2 = 1, digit, digit * 2 - if(digit > 4, 9, 0))
    )) AS luhn_sum,
    (regexp_full_match(number, '[0-9]{12,19}') AND luhn_sum % 10 = 0 AND CASE brand
        WHEN 'visa' THEN length(number) IN (13, 16, 19)
        WHEN 'amex' THEN length(number) = 15
        WHEN 'mastercard' THEN length(number) = 16
        ELSE true
    END) IS TRUE AS number_valid,
    CASE
        WHEN owner IS NULL OR length(regexp_replace(owner, '[\x{10000}-\x{10FFFF}]', '..', 'g')) < 5 THEN 'Wrong name'
        WHEN NOT number_valid THEN 'Wrong card number'
        WHEN regexp_full_match(cvv, '[0-9]{3,4}') IS NOT TRUE THEN 'Wrong CVV'
        ELSE 'accepted'
    END AS status
FROM (SELECT DISTINCT *, regexp_replace(card_number, '[ -]', '', 'g') AS number FROM payment_attempts)
