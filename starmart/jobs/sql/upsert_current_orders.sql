-- Each order as in the last dump that holds it.
SELECT * EXCLUDE (LoadNo, LoadedAt), min(LoadNo) OVER (PARTITION BY Id) AS FirstLoadNo,
       LoadNo AS LastLoadNo, LoadNo < max(LoadNo) OVER () AS IsDeleted
FROM order_snapshots
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LoadNo DESC) = 1
