-- uses: priced_history
SELECT
    a.destination AS from_destination,
    b.destination AS to_destination,
    count(*) AS rebookings,
    count(DISTINCT a.uid) AS accounts,
    count(*) FILTER (a.paid) AS after_payment,
    count(*) FILTER (b.price > a.price) AS upgrades,
    count(*) FILTER (b.price < a.price) AS downgrades,
    coalesce(sum(b.price - a.price), 0)::DECIMAL(20, 2) AS price_change
FROM priced_history a
JOIN priced_history b ON b.uid = a.uid AND b.version = a.version + 1
WHERE a.destination IS NOT NULL AND b.destination IS NOT NULL
GROUP BY a.destination, b.destination
