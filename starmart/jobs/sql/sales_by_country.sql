-- The map. A half cent after an even cent is nudged down, so that halves round to even.
SELECT ShipCountry, Country,
       (SELECT arg_min(Alpha3, Ordinal) FROM country_codes
        WHERE contains(CountryName, Country) OR Alpha3 = Country) AS Code,
       Exact::DOUBLE AS TotalAmt, Units::BIGINT AS Quantity,
       'Country: ' || Country || '<br>Total Sales: '
           || round(Exact - if(abs(Exact) % 0.02 = 0.005, sign(Exact) * 0.001, 0), 2) AS Label
FROM (
    SELECT ShipCountry, if(ShipCountry = 'UK', 'United Kingdom', ShipCountry) AS Country,
           sum(ItemTotal) AS Exact, sum(Quantity) AS Units
    FROM charted_lines GROUP BY ALL
)
