-- Freight per line by the largest-remainder method, in whole cents.
WITH weighted AS (
    SELECT l.Id, OrderId, (Freight * 100)::HUGEINT AS Cents,
           if(max(Quantity) OVER (PARTITION BY OrderId) > 0, if(Quantity > 0, Quantity, 0), 1)
               AS Weight
    FROM unique_lines AS l JOIN unique_orders AS o ON o.Id = l.OrderId
),
shares AS (
    SELECT *, (Cents * Weight % Whole + Whole) % Whole AS Remainder,
           (Cents * Weight - Remainder) // Whole AS Down
    FROM (SELECT *, sum(Weight) OVER (PARTITION BY OrderId) AS Whole FROM weighted)
),
topped_up AS (
    SELECT *, row_number() OVER (PARTITION BY OrderId ORDER BY Remainder DESC, Id)
              <= Cents - sum(Down) OVER (PARTITION BY OrderId) AS GetsCent
    FROM shares
)
SELECT Id, OrderId, ((Down + GetsCent::INT)::BIGINT * 0.01)::DECIMAL(12, 2) AS AllocatedFreight
FROM topped_up
