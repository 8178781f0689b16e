-- The rows that occur once in the current orders and their last dump together.
SELECT * EXCLUDE (Side), min(Side) AS Side
FROM (
    SELECT *, 'new' AS Side FROM src_order
    UNION ALL
    SELECT * EXCLUDE (LoadNo, LoadedAt), 'old' FROM order_snapshots
    WHERE LoadNo = (SELECT max(LoadNo) FROM order_snapshots)
)
GROUP BY ALL HAVING count(*) = 1
