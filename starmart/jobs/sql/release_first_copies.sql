-- The first of each group of duplicate orders, filled.
SELECT Id, CustomerId, EmployeeId, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight,
       ShipRegion, ShipCountry
FROM (
    SELECT coalesce(COLUMNS('Id$|ShipVia|Freight'), -1),
           coalesce(nullif(coalesce(COLUMNS('Date$|ShipRegion|ShipCountry'), 'Unknown Value'), ''),
                    'Missing Value')
    FROM (SELECT min(Id) AS Id, * EXCLUDE (Id) FROM src_order GROUP BY ALL HAVING count(*) > 1)
)
