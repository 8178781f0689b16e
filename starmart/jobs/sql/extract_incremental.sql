-- The order dumps loaded in turn. Step n holds the master and the rejects after the nth dump.
WITH RECURSIVE dumps AS (
    SELECT dense_rank() OVER (ORDER BY LoadNo) AS Step, LoadNo, Id, Raw,
           struct_pack(CustomerId, EmployeeId, OrderDate, RequiredDate, ShippedDate, ShipVia,
                       Freight, ShipRegion, ShipCountry) AS Filled
    FROM (
        SELECT struct_pack(CustomerId, EmployeeId, OrderDate, RequiredDate, ShippedDate, ShipVia,
                           Freight, ShipRegion, ShipCountry) AS Raw,
               coalesce(COLUMNS('LoadNo|Id$|ShipVia|Freight'), -1),
               coalesce(nullif(coalesce(COLUMNS('Date$|Region|Country'), 'Unknown Value'), ''),
                        'Missing Value')
        FROM order_snapshots
    )
),
steps AS (
    SELECT Step, LoadNo, Id, Raw, Filled, count(*) OVER (PARTITION BY Raw) > 1 AS Rejected
    FROM dumps WHERE Step = 1
    UNION ALL (
        SELECT Step + 1, LoadNo, Id, Raw, Filled, Rejected
        FROM steps WHERE Step < (SELECT max(Step) FROM dumps)
        UNION ALL
        SELECT d.Step, d.LoadNo, d.Id, d.Raw, d.Filled, count(*) OVER (PARTITION BY d.Raw) > 1
        FROM dumps AS d
        ANTI JOIN steps AS s
            ON s.Id = d.Id AND if(s.Rejected, s.Raw IS NOT DISTINCT FROM d.Raw, s.Filled = d.Filled)
        WHERE d.Step = (SELECT max(Step) + 1 FROM steps)
    )
)
SELECT Id, unnest(if(Rejected, Raw, Filled)), if(Rejected, 'reject', 'master') AS Layer, LoadNo
FROM steps WHERE Step = (SELECT max(Step) FROM dumps)
