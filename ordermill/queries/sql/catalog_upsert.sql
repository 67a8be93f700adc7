WITH merged AS (
    SELECT
        category, sub_category, product,
        coalesce(fresh.max_order_quantity, live.max_order_quantity) AS max_order_quantity,
        coalesce(fresh.price, live.price) AS price,
        if(live.product IS NULL, fresh.warehouse_quantity, live.warehouse_quantity) AS warehouse_quantity,
        coalesce(fresh.production_price, live.production_price) AS production_price,
        live.product IS NULL AS is_new,
        (live.max_order_quantity, live.price, live.production_price) AS old_values
    FROM product_catalog AS live
    FULL JOIN {{catalog_from_past_sales}} AS fresh USING (category, sub_category, product)
)
SELECT
    * EXCLUDE (is_new, old_values),
    CASE
        WHEN is_new THEN 'inserted'
        WHEN old_values IS DISTINCT FROM (max_order_quantity, price, production_price) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM merged
