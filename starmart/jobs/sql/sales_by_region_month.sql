-- The regional chart. A half cent after an even cent is nudged down, so that halves round to even.
SELECT OrderYear, OrderMonthNum, ShipRegion, Exact::DOUBLE AS TotalAmt, Units::BIGINT AS Quantity,
       OrderYear || '-' || OrderMonthNum AS CompoundedDate, Exact::DOUBLE * 0.001 AS MarkerSize,
       'Total Sales: '
           || round(Exact - if(abs(Exact) % 0.02 = 0.005, sign(Exact) * 0.001, 0), 2) AS Label
FROM (
    SELECT OrderYear, OrderMonthNum, ShipRegion, sum(ItemTotal) AS Exact, sum(Quantity) AS Units
    FROM charted_lines GROUP BY ALL
)
