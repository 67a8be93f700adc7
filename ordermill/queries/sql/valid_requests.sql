-- The valid requests with their catalog row and shipping prices, numbered per product.
SELECT
    requests.*,
    catalog.* EXCLUDE (category, sub_category, product),
    ship_modes.price AS ship_mode_price,
    ship_types.price AS ship_type_price,
    dense_rank() OVER (ORDER BY category, sub_category, product) AS product_id,
    row_number() OVER (PARTITION BY category, sub_category, product ORDER BY seq) AS step
FROM order_requests AS requests
JOIN product_catalog AS catalog USING (category, sub_category, product)
JOIN ship_modes USING (ship_mode)
JOIN ship_types USING (ship_type)
WHERE warehouse_quantity IS NOT NULL AND quantity BETWEEN 1 AND max_order_quantity
