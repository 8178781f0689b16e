-- Each dump outer-joined with the one before.
WITH new AS (
    SELECT DISTINCT s.* EXCLUDE (LoadedAt) FROM order_snapshots AS s JOIN order_loads USING (LoadNo)
    WHERE Previous IS NOT NULL
),
old AS (
    SELECT DISTINCT s.* EXCLUDE (LoadNo, LoadedAt), l.LoadNo
    FROM order_snapshots AS s JOIN order_loads AS l ON l.Previous = s.LoadNo
)
SELECT LoadNo, Id,
       CASE WHEN old.Id IS NULL THEN 'insert' WHEN new.Id IS NULL THEN 'delete'
            ELSE 'update' END AS Change,
       if(Change != 'update', NULL, concat_ws(',',
           if(new.CustomerId IS DISTINCT FROM old.CustomerId, 'CustomerId', NULL),
           if(new.EmployeeId IS DISTINCT FROM old.EmployeeId, 'EmployeeId', NULL),
           if(new.OrderDate IS DISTINCT FROM old.OrderDate, 'OrderDate', NULL),
           if(new.RequiredDate IS DISTINCT FROM old.RequiredDate, 'RequiredDate', NULL),
           if(new.ShippedDate IS DISTINCT FROM old.ShippedDate, 'ShippedDate', NULL),
           if(new.ShipVia IS DISTINCT FROM old.ShipVia, 'ShipVia', NULL),
           if(new.Freight IS DISTINCT FROM old.Freight, 'Freight', NULL),
           if(new.ShipRegion IS DISTINCT FROM old.ShipRegion, 'ShipRegion', NULL),
           if(new.ShipCountry IS DISTINCT FROM old.ShipCountry, 'ShipCountry', NULL)
       )) AS ChangedColumns
FROM new FULL JOIN old USING (LoadNo, Id)
WHERE ChangedColumns IS DISTINCT FROM ''
