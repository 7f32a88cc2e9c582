SELECT message_id, uid, ts, email, message, sha256('contact:' || message_id) AS contact_key
FROM (
    SELECT * FROM contact_messages
    WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
)
JOIN accounts USING (uid)
