-- The views that every other statement may use. This file is put in front of each of them.
WITH RECURSIVE

-- A date is valid exactly if it equals a Date of this calendar.
calendar AS (
    SELECT n AS DateKey, n AS DateId, strftime(d, '%Y-%m-%d') AS Date,
           strftime(d, '%w') AS DayNameNum, strftime(d, '%A') AS DayNameFull,
           strftime(d, '%a') AS DayNameAbbrev, month(d)::INT AS MonthNum,
           strftime(d, '%B') AS MonthFull, strftime(d, '%b') AS MonthAbbrev, day(d)::INT AS Day,
           year(d)::INT AS Year, week(d)::INT AS Week, quarter(d)::INT AS Quarter,
           if(month(d) <= 6, 1, 2) AS Half
    FROM (SELECT n, DATE '1900-01-01' + n::INT AS d FROM range(73414) AS t(n))
),
valid AS (SELECT Date AS text, Date::DATE AS day, DateKey AS key FROM calendar),

-- Raw rows with their valid days and amounts.
dated_orders AS (
    SELECT o.*, p.day AS Placed, r.day AS Due, s.day AS Sent
    FROM src_order AS o
    LEFT JOIN valid AS p ON p.text = o.OrderDate
    LEFT JOIN valid AS r ON r.text = o.RequiredDate
    LEFT JOIN valid AS s ON s.text = o.ShippedDate
),
priced_lines AS (
    SELECT *, coalesce(UnitPrice::DECIMAL(20, 2) * Quantity * (1 - Discount), 0) AS Amount
    FROM src_order_detail
),

-- Unique rows: those that have no copy.
unique_lines AS (
    FROM priced_lines
    QUALIFY count(*) OVER (PARTITION BY OrderId, ProductId, UnitPrice, Quantity, Discount) = 1
),
unique_orders AS (
    FROM dated_orders
    QUALIFY count(*) OVER (PARTITION BY CustomerId, EmployeeId, OrderDate, RequiredDate,
                           ShippedDate, ShipVia, Freight, ShipRegion, ShipCountry) = 1
),
unique_products AS (
    FROM src_product
    QUALIFY count(*) OVER (PARTITION BY ProductName, SupplierId, UnitPrice, UnitsInStock,
                           UnitsOnOrder, ReorderLevel) = 1
),
unique_customers AS (
    FROM src_customer QUALIFY count(*) OVER (PARTITION BY CompanyName, Address, Phone) = 1
),
unique_suppliers AS (FROM src_supplier QUALIFY count(*) OVER (PARTITION BY CompanyName, City) = 1),
unique_employees AS (
    FROM src_employee QUALIFY count(*) OVER (PARTITION BY LastName, FirstName, ReportsTo, Notes) = 1
),
unique_shippers AS (FROM src_shipper QUALIFY count(*) OVER (PARTITION BY CompanyName, Depot) = 1),
unique_types AS (
    FROM src_customer_demographic QUALIFY count(*) OVER (PARTITION BY Description) = 1
),
unique_segments AS (
    FROM src_customer_segment QUALIFY count(*) OVER (PARTITION BY CustomerId, CustomerTypeId) = 1
),

-- Clean rows: unique, filled and keyed.
clean_lines AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS OrderDetailKey,
           coalesce(COLUMNS(* EXCLUDE (Amount)), -1)
    FROM unique_lines
),
clean_orders AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS OrderKey,
           coalesce(COLUMNS('Id$|ShipVia|Freight'), -1),
           coalesce(nullif(coalesce(COLUMNS('Date$|ShipRegion|ShipCountry'), 'Unknown Value'), ''),
                    'Missing Value'),
           Placed - DATE '1900-01-01' AS OrderDateKey, Due - DATE '1900-01-01' AS RequiredDateKey,
           Sent - DATE '1900-01-01' AS ShippedDateKey
    FROM unique_orders
),
clean_products AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS ProductKey,
           coalesce(COLUMNS(* EXCLUDE (ProductName)), -1),
           coalesce(nullif(coalesce(COLUMNS('ProductName'), 'Unknown Value'), ''), 'Missing Value')
    FROM unique_products
),
clean_customers AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS CustomerKey, Id,
           coalesce(nullif(coalesce(COLUMNS(* EXCLUDE (Id)), 'Unknown Value'), ''), 'Missing Value')
    FROM unique_customers
),
clean_suppliers AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS SupplierKey, Id,
           coalesce(nullif(coalesce(COLUMNS(* EXCLUDE (Id)), 'Unknown Value'), ''), 'Missing Value')
    FROM unique_suppliers
),
clean_employees AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS EmployeeKey,
           coalesce(COLUMNS('Id|ReportsTo'), -1),
           coalesce(nullif(coalesce(COLUMNS('Name|Notes'), 'Unknown Value'), ''), 'Missing Value')
    FROM unique_employees
),
clean_shippers AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS ShipperKey, Id,
           coalesce(nullif(coalesce(COLUMNS(* EXCLUDE (Id)), 'Unknown Value'), ''), 'Missing Value')
    FROM unique_shippers
),
clean_types AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS CustomerDemographicKey, *
    FROM (SELECT coalesce(nullif(coalesce(COLUMNS(*), 'Unknown Value'), ''), 'Missing Value')
          FROM unique_types)
),
clean_segments AS (
    SELECT row_number() OVER (ORDER BY Id) - 1 AS CustomerSegmentKey,
           coalesce(COLUMNS(* EXCLUDE (CustomerTypeId)), -1),
           coalesce(nullif(coalesce(COLUMNS('CustomerTypeId'), 'Unknown Value'), ''),
                    'Missing Value')
    FROM unique_segments
),

-- Clean lines with all their ancestors, and the subsets that the four facts count.
flat_lines AS (
    SELECT l.OrderDetailKey, l.Id AS OrderDetailId, l.OrderId, l.ProductId,
           l.UnitPrice AS OrderDetailUnitPrice, l.Quantity, l.Discount::DECIMAL(4, 2) AS Discount,
           o.OrderKey, o.CustomerId, o.EmployeeId, o.OrderDate, o.RequiredDate, o.ShippedDate,
           o.ShipVia, o.Freight, o.ShipRegion, o.ShipCountry,
           p.ProductKey, p.ProductName, p.SupplierId, p.UnitPrice AS ProductUnitPrice,
           p.UnitsInStock, p.UnitsOnOrder, p.ReorderLevel,
           c.CustomerKey, c.CompanyName AS OrderDetailCompanyName, c.Address, c.Phone,
           e.EmployeeKey, e.LastName, e.FirstName, e.ReportsTo, e.Notes,
           u.SupplierKey, u.CompanyName AS SupplierCompanyName, u.City,
           o.OrderDateKey, o.RequiredDateKey, o.ShippedDateKey, s.ShipperKey, s.CompanyName, s.Depot
    FROM clean_lines AS l
    LEFT JOIN clean_orders AS o ON o.Id = l.OrderId
    LEFT JOIN clean_products AS p ON p.Id = l.ProductId
    LEFT JOIN clean_customers AS c ON c.Id = o.CustomerId
    LEFT JOIN clean_employees AS e ON e.Id = o.EmployeeId
    LEFT JOIN clean_suppliers AS u ON u.Id = p.SupplierId
    LEFT JOIN clean_shippers AS s ON s.Id = o.ShipVia
),
measured_lines AS (
    SELECT *, OrderDetailUnitPrice::DECIMAL(20, 2) * Quantity AS Extended,
           Extended * Discount AS Discounted, Extended - Discounted AS Total,
           year(DATE '1900-01-01' + OrderDateKey::INT)::INT AS OrderYear,
           month(DATE '1900-01-01' + OrderDateKey::INT)::INT AS OrderMonthNum
    FROM flat_lines
),
ordered_lines AS (
    FROM measured_lines
    WHERE OrderDateKey + RequiredDateKey + CustomerKey + EmployeeKey IS NOT NULL
),
sold_lines AS (FROM ordered_lines WHERE ProductKey IS NOT NULL),
shipped_lines AS (FROM ordered_lines WHERE ShippedDateKey + ShipperKey IS NOT NULL),
purchased_lines AS (FROM measured_lines WHERE SupplierKey + ShipperKey IS NOT NULL),

-- What the charts count: an order's sum of a product, once per line that has the summed quantity.
charted_lines AS (
    SELECT OrderYear, OrderMonthNum, ShipRegion, ShipCountry, Quantity,
           sum(Total) OVER item AS ItemTotal
    FROM sold_lines
    WINDOW item AS (PARTITION BY OrderKey, ProductKey)
    QUALIFY Quantity = sum(Quantity) OVER item
),

-- The order dumps, each with the number of the one before.
order_loads AS (
    SELECT LoadNo, lag(LoadNo) OVER (ORDER BY LoadNo) AS Previous
    FROM (SELECT DISTINCT LoadNo FROM order_snapshots)
),

-- The product dumps loaded in turn. Step n holds the master and the rejects after the nth dump.
product_dumps AS (
    SELECT dense_rank() OVER (ORDER BY LoadNo) AS Step, LoadNo, Id,
           struct_pack(ProductName, SupplierId, UnitPrice, UnitsInStock, UnitsOnOrder,
                       ReorderLevel) AS Raw,
           struct_pack(
               ProductName := if(ProductName = '', 'Missing Value',
                                 coalesce(ProductName, 'Unknown Value')),
               SupplierId := coalesce(SupplierId, -1), UnitPrice := coalesce(UnitPrice, -1),
               UnitsInStock := coalesce(UnitsInStock, -1),
               UnitsOnOrder := coalesce(UnitsOnOrder, -1),
               ReorderLevel := coalesce(ReorderLevel, -1)
           ) AS Filled
    FROM product_snapshots
),
product_steps AS (
    SELECT Step, LoadNo, Id, Raw, Filled, count(*) OVER (PARTITION BY Raw) > 1 AS Rejected
    FROM product_dumps WHERE Step = 1
    UNION ALL (
        SELECT Step + 1, LoadNo, Id, Raw, Filled, Rejected
        FROM product_steps WHERE Step < (SELECT max(Step) FROM product_dumps)
        UNION ALL
        SELECT d.Step, d.LoadNo, d.Id, d.Raw, d.Filled, count(*) OVER (PARTITION BY d.Raw) > 1
        FROM product_dumps AS d
        ANTI JOIN product_steps AS s
            ON s.Id = d.Id AND if(s.Rejected, s.Raw IS NOT DISTINCT FROM d.Raw, s.Filled = d.Filled)
        WHERE d.Step = (SELECT max(Step) + 1 FROM product_steps)
    )
),
staged_products AS (FROM product_steps WHERE Step = (SELECT max(Step) FROM product_dumps))
