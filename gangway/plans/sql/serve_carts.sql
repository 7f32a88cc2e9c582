-- uses: checkout_carts, gate_requests
WITH shown AS (
    SELECT uid, coalesce(ts, '-infinity') AS since, seq,
        if(room_type IS NULL, NULL, struct_pack(
            destination,
            room := regexp_replace(regexp_replace(room_type, '%20', ' '), '%20', ' '),
            price := room_price,
            dates := start_date || ' to ' || end_date
        )) AS cart
    FROM checkout_carts
    QUALIFY seq = max(seq) OVER (PARTITION BY uid, ts)
), compared AS (
    SELECT *, cart IS NOT DISTINCT FROM first_value(cart) OVER (PARTITION BY uid ORDER BY seq DESC) AS is_current
    FROM shown
)
SELECT
    request_id, r.ts, r.uid,
    CASE
        WHEN NOT signed_in THEN 'redirected' WHEN seq IS NULL THEN 'no_profile' WHEN cart IS NULL THEN 'no_booking'
        ELSE 'shown'
    END AS status,
    cart.destination, cart.room, cart.price, cart.dates,
    if(status = 'shown', is_current, NULL) AS still_current
FROM (SELECT * FROM gate_requests WHERE page = 'payment.html') r
ASOF LEFT JOIN compared c ON c.uid = r.uid AND r.ts >= c.since
