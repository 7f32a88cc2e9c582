-- uses: live_writes
WITH spans AS (
    SELECT *, lead(seq) OVER w AS closed_seq, lead(ts) OVER w AS closed_at
    FROM live_writes
    WHERE op = 'set' OR patch.room_type IS NOT NULL
    WINDOW w AS (PARTITION BY uid ORDER BY seq)
), settled AS (
    SELECT s.seq, count(w.patch.card_info) > 0 AS paid, count(w.patch.confirmation_number) > 0 AS confirmed
    FROM spans s
    JOIN live_writes w ON w.uid = s.uid AND w.seq >= s.seq AND (w.seq < closed_seq OR closed_seq IS NULL)
    GROUP BY s.seq
)
SELECT
    uid, row_number() OVER w AS version, seq, ts,
    patch.destination, patch.start_date, patch.end_date, patch.room_type, patch.room_price,
    lag(patch.destination) OVER w AS previous_destination,
    closed_at, closed_seq IS NULL AS is_current, paid, confirmed
FROM spans
JOIN settled USING (seq)
WHERE patch.room_type IS NOT NULL
WINDOW w AS (PARTITION BY uid ORDER BY seq)
