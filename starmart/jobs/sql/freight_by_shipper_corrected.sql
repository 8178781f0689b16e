-- Freight once per order and once per line.
SELECT ShipVia, date_trunc('month', ShippedDate::DATE)::DATE AS ShippedMonth,
       count(DISTINCT OrderKey) AS Orders, (sum(Freight) FILTER (IsFirstLine))::DOUBLE AS Freight,
       sum(Freight)::DOUBLE AS FactFreight, sum(Total)::DOUBLE AS TotalAmt
FROM (SELECT *, row_number() OVER (PARTITION BY OrderKey) = 1 AS IsFirstLine FROM shipped_lines)
GROUP BY ALL
