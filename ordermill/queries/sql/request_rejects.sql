WITH settled AS (SELECT seq, accepted, old_stock FROM {{settled_requests}})
SELECT
    seq, requests.product, quantity,
    CASE
        WHEN catalog.product IS NULL THEN 'unknown_product'
        WHEN warehouse_quantity IS NULL OR max_order_quantity IS NULL THEN 'not_stocked'
        WHEN ship_modes.price IS NULL THEN 'unknown_ship_mode'
        WHEN ship_types.price IS NULL THEN 'unknown_ship_type'
        WHEN accepted IS NULL THEN 'bad_quantity'
        ELSE 'out_of_stock'
    END AS reason,
    old_stock AS available_stock
FROM order_requests AS requests
LEFT JOIN product_catalog AS catalog USING (category, sub_category, product)
LEFT JOIN ship_modes USING (ship_mode)
LEFT JOIN ship_types USING (ship_type)
LEFT JOIN settled USING (seq)
WHERE accepted IS NOT TRUE
