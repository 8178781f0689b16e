-- Shipped units per company, and its share.
SELECT CompanyName, Units::BIGINT AS Quantity,
       100 * Units / nullif(sum(Units) OVER (), 0) AS Percentage
FROM (SELECT CompanyName, sum(Quantity) AS Units FROM shipped_lines GROUP BY ALL)
