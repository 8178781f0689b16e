-- Everyone whom a customer can reach through shared names and phone numbers.
WITH RECURSIVE marks AS (
    SELECT Id, 'name' AS Kind, regexp_replace(lower(CompanyName), '[ .,]', '', 'g') AS Plain
    FROM src_customer WHERE Plain NOT IN ('', 'null', 'unknownvalue')
    UNION ALL
    SELECT Id, 'phone', regexp_replace(Phone, '[^0-9]', '', 'g') AS Plain
    FROM src_customer WHERE Plain != ''
),
links AS (SELECT DISTINCT a.Id, b.Id AS Other FROM marks AS a JOIN marks AS b USING (Kind, Plain)),
reach AS (
    SELECT Id AS CustomerId, Id FROM src_customer
    UNION
    SELECT CustomerId, Other FROM reach JOIN links USING (Id)
)
SELECT CustomerId, min(Id) AS ClusterId, count(*) AS ClusterSize FROM reach GROUP BY CustomerId
