-- Monthly sales per product, joined with the product's earlier months.
WITH monthly AS (
    SELECT ProductId, date_trunc('month', Placed)::DATE AS OrderMonth, sum(Amount) AS Sales
    FROM unique_lines AS l JOIN unique_orders AS o ON o.Id = l.OrderId
    WHERE ProductId IS NOT NULL AND Placed IS NOT NULL GROUP BY ALL
)
SELECT m.ProductId, m.OrderMonth, m.Sales::DOUBLE AS NetAmt,
       sum(if(e.OrderMonth = m.OrderMonth - INTERVAL 1 MONTH, e.Sales, 0))::DOUBLE
           AS PreviousMonthAmt,
       sum(if(e.OrderMonth = m.OrderMonth - INTERVAL 1 YEAR, e.Sales, 0))::DOUBLE
           AS PreviousYearAmt,
       sum(if(year(e.OrderMonth) = year(m.OrderMonth), e.Sales, 0))::DOUBLE AS YearToDateAmt,
       if(PreviousYearAmt > 0, m.Sales::DOUBLE / PreviousYearAmt, NULL) AS YearRatio
FROM monthly AS m JOIN monthly AS e ON e.ProductId = m.ProductId AND e.OrderMonth <= m.OrderMonth
GROUP BY m.ProductId, m.OrderMonth, m.Sales
