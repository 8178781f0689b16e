-- Clean lines per delivery status. The label's percentage is rounded in whole hundredths.
WITH counts AS (
    SELECT unnest(['completed', 'late', 'on_time', 'undelivered']) AS Status,
           unnest([
               count(*) FILTER (ShippedDate IS DISTINCT FROM 'Unknown Value'),
               count(*) FILTER (ShippedDate != 'Unknown Value' AND ShippedDate > RequiredDate),
               count(*) FILTER (ShippedDate != 'Unknown Value' AND ShippedDate <= RequiredDate),
               count(*) FILTER (ShippedDate = 'Unknown Value')
           ]) AS Value,
           nullif(count(*), 0) AS Lines
    FROM flat_lines
),
rounded AS (
    SELECT *, 10000 * Value // Lines AS Down, 2 * (10000 * Value % Lines) AS Twice,
           Down + (Twice > Lines OR (Twice = Lines AND Down % 2 = 1))::INT AS Hundredths
    FROM counts
)
SELECT Status, Value, 100 * Value / Lines AS Percentage,
       if(Status = 'undelivered', NULL, Value || ' (' || (Hundredths / 100) || '%)') AS Label
FROM rounded
