-- Stock against the last 90 days' demand and against unshipped orders.
WITH demand AS (
    SELECT ProductId,
           sum(Quantity) FILTER (Placed > (SELECT max(Placed) - 90 FROM unique_orders)) AS Sold,
           sum(Quantity) FILTER (ShippedDate IS NULL) AS Unshipped
    FROM unique_lines AS l JOIN unique_orders AS o ON o.Id = l.OrderId
    WHERE Quantity > 0 GROUP BY ProductId
)
SELECT Id AS ProductId, coalesce(Sold, 0)::BIGINT AS UnitsSold,
       coalesce(Unshipped, 0)::BIGINT AS UnitsUnshipped,
       90 * UnitsInStock::DOUBLE / Sold AS CoverDays,
       greatest(UnitsUnshipped - coalesce(UnitsInStock, 0) - coalesce(UnitsOnOrder, 0), 0)
           AS Shortfall
FROM unique_products AS p LEFT JOIN demand AS d ON d.ProductId = p.Id
