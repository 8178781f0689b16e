-- Every line once per type of its order's customer.
WITH links AS (
    SELECT DISTINCT CustomerId, t.Id AS TypeId
    FROM unique_segments AS s JOIN unique_types AS t ON t.Id = s.CustomerTypeId
)
SELECT coalesce(TypeId, 'Unknown Value') AS CustomerTypeId, count(DISTINCT OrderId) AS Orders,
       sum(Amount)::DOUBLE AS NetAmt, sum(Amount::DOUBLE / Types) AS AllocatedAmt
FROM (
    SELECT TypeId, OrderId, Amount, count(*) OVER (PARTITION BY l.Id) AS Types
    FROM unique_lines AS l
    JOIN unique_orders AS o ON o.Id = l.OrderId
    LEFT JOIN links USING (CustomerId)
)
GROUP BY ALL
