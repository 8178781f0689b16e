-- Every distinct filled version of an order.
SELECT DISTINCT Id, CustomerId, EmployeeId, OrderDate, RequiredDate, ShippedDate, ShipVia, Freight,
       ShipRegion, ShipCountry
FROM (
    SELECT coalesce(COLUMNS('Id$|ShipVia|Freight'), -1),
           coalesce(nullif(coalesce(COLUMNS('Date$|ShipRegion|ShipCountry'), 'Unknown Value'), ''),
                    'Missing Value')
    FROM order_snapshots
)
