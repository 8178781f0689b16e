-- The orders with real dates, and the columns whose text was none.
SELECT Id, CustomerId, EmployeeId, Placed AS OrderDate, Due AS RequiredDate, Sent AS ShippedDate,
       ShipVia, Freight, ShipRegion, ShipCountry,
       nullif(concat_ws(',',
           if(o.OrderDate IS NOT NULL AND Placed IS NULL, 'OrderDate', NULL),
           if(o.RequiredDate IS NOT NULL AND Due IS NULL, 'RequiredDate', NULL),
           if(o.ShippedDate IS NOT NULL AND Sent IS NULL, 'ShippedDate', NULL)
       ), '') AS BadColumns
FROM dated_orders AS o
