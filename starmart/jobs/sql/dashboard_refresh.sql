-- The rows and the plotted total of each panel.
SELECT Report, Tab, RowCount, coalesce(Plotted, 0)::DOUBLE AS Total
FROM (
    SELECT 'sales_by_country' AS Report, 'sales' AS Tab, count(DISTINCT ShipCountry) AS RowCount,
           sum(ItemTotal)::DOUBLE AS Plotted
    FROM charted_lines
    UNION ALL
    SELECT 'sales_by_region_month', 'sales', count(DISTINCT (OrderYear, OrderMonthNum, ShipRegion)),
           sum(ItemTotal)
    FROM charted_lines
    UNION ALL
    SELECT 'sales_by_month', 'sales', count(DISTINCT (OrderYear, OrderMonthNum)), sum(Total)
    FROM sold_lines
    UNION ALL
    -- A line is completed or undelivered, and a shipped one is also late or on time.
    SELECT 'delivery_scorecard', 'shipment', 4, sum(if(ShippedDate != 'Unknown Value', 2, 1))
    FROM flat_lines
    UNION ALL
    SELECT 'units_by_shipper_name', 'shipment', count(DISTINCT CompanyName), sum(Quantity)
    FROM shipped_lines
    UNION ALL
    SELECT 'products_under_reorder', 'inventory', count(*), sum(ReorderLevel::BIGINT - UnitsInStock)
    FROM clean_products WHERE UnitsInStock < ReorderLevel
    UNION ALL
    SELECT 'backordered_products', 'inventory', count(*), sum(UnitsOnOrder::BIGINT - UnitsInStock)
    FROM clean_products WHERE UnitsInStock < UnitsOnOrder
)
