WITH last_sales AS (
    SELECT category, sub_category, product, max(order_datetime)::DATE AS last_sale_date, min(age) AS idle_days
    FROM {{recent_sales}}
    GROUP BY ALL
)
SELECT
    category, sub_category, product, warehouse_quantity, last_sale_date, idle_days,
    (warehouse_quantity * production_price)::DOUBLE AS stock_value
FROM product_catalog
LEFT JOIN last_sales USING (category, sub_category, product)
WHERE warehouse_quantity > 0 AND (idle_days IS NULL OR idle_days >= 90)
