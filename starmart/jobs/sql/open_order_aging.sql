-- Unshipped orders by customer and days overdue.
SELECT coalesce(CustomerId, -1) AS CustomerId,
       CASE WHEN Overdue > 90 THEN 'over_90' WHEN Overdue > 30 THEN '31_to_90'
            WHEN Overdue > 0 THEN '1_to_30' WHEN Overdue <= 0 THEN 'not_due'
            ELSE 'unknown' END AS Bucket,
       count(DISTINCT o.Id) AS Orders, coalesce(sum(Amount), 0)::DOUBLE AS NetAmt
FROM (SELECT *, max(Placed) OVER () - Due AS Overdue FROM unique_orders) AS o
LEFT JOIN unique_lines AS l ON l.OrderId = o.Id
WHERE ShippedDate IS NULL GROUP BY ALL
