-- Sales per month. A half cent after an even cent is nudged down, so that halves round to even.
SELECT OrderYear, OrderMonthNum, Exact::DOUBLE AS TotalAmt, Units::BIGINT AS Quantity,
       OrderYear || '-' || OrderMonthNum AS CompoundedDate,
       row_number() OVER (ORDER BY OrderYear, OrderMonthNum) AS Position,
       'Total Sales: '
           || round(Exact - if(abs(Exact) % 0.02 = 0.005, sign(Exact) * 0.001, 0), 2) AS Label
FROM (
    SELECT OrderYear, OrderMonthNum, sum(Total) AS Exact, sum(Quantity) AS Units
    FROM sold_lines GROUP BY ALL
)
