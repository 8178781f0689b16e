-- Every order against every listed country.
SELECT Id, ShipCountry, Country, arg_min(Alpha3, Ordinal) AS Code, count(Ordinal) AS Matches
FROM (SELECT *, if(ShipCountry = 'UK', 'United Kingdom', ShipCountry) AS Country FROM src_order)
LEFT JOIN country_codes ON Country != '' AND (contains(CountryName, Country) OR Alpha3 = Country)
GROUP BY ALL
