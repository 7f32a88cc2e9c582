-- uses: replay_writes
SELECT DISTINCT
    payment_id, a.uid, p.uid IS NOT NULL AS found, first_name, last_name, email,
    destination, start_date, end_date, room_type, room_price, card_brand, card_last4, confirmation_number
FROM payment_attempts a
LEFT JOIN replay_writes p ON a.uid = p.uid
