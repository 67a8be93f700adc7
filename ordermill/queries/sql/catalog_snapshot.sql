WITH closing AS (
    SELECT category, sub_category, product, arg_max(new_stock, seq) AS stock FROM {{settled_requests}} GROUP BY ALL
)
SELECT product_catalog.* REPLACE (coalesce(stock, warehouse_quantity) AS warehouse_quantity)
FROM product_catalog
LEFT JOIN closing USING (category, sub_category, product)
