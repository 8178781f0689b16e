-- Every clean order with its parents and its dates.
SELECT OrderKey, o.Id AS OrderId, CustomerId, EmployeeId, o.OrderDate, RequiredDate, ShippedDate,
       ShipVia, Freight, ShipRegion, ShipCountry,
       CustomerKey, c.CompanyName AS OrderCompanyName, Address, Phone,
       EmployeeKey, LastName, FirstName, ReportsTo, Notes,
       d.* EXCLUDE (OrderDate), RequiredDateKey, ShippedDateKey,
       ShipperKey, s.CompanyName AS ShipperCompanyName, Depot
FROM clean_orders AS o
LEFT JOIN clean_customers AS c ON c.Id = o.CustomerId
LEFT JOIN clean_employees AS e ON e.Id = o.EmployeeId
LEFT JOIN (SELECT COLUMNS('(.*)') AS "Order\1" FROM calendar) AS d ON d.OrderDate = o.OrderDate
LEFT JOIN clean_shippers AS s ON s.Id = o.ShipVia
