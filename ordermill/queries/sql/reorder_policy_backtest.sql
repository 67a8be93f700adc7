WITH policies (reorder_factor, lot_factor) AS (VALUES (100, 1000), (10, 100), (2, 10), (1, 2)),
moves AS (
    SELECT
        reorder_factor, lot_factor, category, sub_category, product,
        count(*) FILTER (restocked) AS restocks,
        arg_max(new_stock, seq) AS closing
    FROM {{stock_steps}}
    GROUP BY ALL
)
SELECT
    reorder_factor, lot_factor, category,
    coalesce(sum(restocks), 0)::BIGINT AS restock_count,
    coalesce(sum(restocks * lot_factor * max_order_quantity), 0)::BIGINT AS restocked_units,
    coalesce(sum(coalesce(closing, warehouse_quantity)), 0)::BIGINT AS closing_units,
    coalesce(sum(coalesce(closing, warehouse_quantity) * production_price), 0)::DOUBLE AS closing_value
FROM (SELECT * FROM product_catalog, policies) AS trials
LEFT JOIN moves USING (reorder_factor, lot_factor, category, sub_category, product)
GROUP BY ALL
