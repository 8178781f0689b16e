-- The orders of each month in each dump, outer-joined with those in the dump before.
WITH monthly AS (
    SELECT DISTINCT LoadNo, Id, date_trunc('month', day)::DATE AS OrderMonth
    FROM order_snapshots JOIN valid ON text = OrderDate
),
new AS (SELECT m.* FROM monthly AS m JOIN order_loads USING (LoadNo) WHERE Previous IS NOT NULL),
old AS (
    SELECT l.LoadNo, Id, OrderMonth FROM monthly AS m JOIN order_loads AS l ON l.Previous = m.LoadNo
),
worth AS (SELECT OrderId, sum(Amount) AS Sales FROM priced_lines GROUP BY OrderId)
SELECT LoadNo, OrderMonth, count(new.Id) AS Orders, count(*) - count(old.Id) AS OrdersAdded,
       count(*) - count(new.Id) AS OrdersRemoved,
       coalesce(sum(Sales) FILTER (new.Id IS NOT NULL), 0)::DOUBLE AS NetAmt,
       coalesce(sum(Sales) FILTER (old.Id IS NOT NULL), 0)::DOUBLE AS PreviousNetAmt
FROM new FULL JOIN old USING (LoadNo, Id, OrderMonth)
LEFT JOIN worth ON OrderId = coalesce(new.Id, old.Id)
GROUP BY LoadNo, OrderMonth
