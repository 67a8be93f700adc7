WITH moves AS (
    SELECT
        category, sub_category, product,
        sum(quantity) FILTER (accepted) AS sold,
        sum(lot_factor * max_order_quantity) FILTER (restocked) AS added,
        arg_max(new_stock, seq) AS closing
    FROM {{settled_requests}}
    GROUP BY ALL
)
SELECT
    category, sub_category,
    coalesce(sum(warehouse_quantity), 0)::BIGINT AS opening_units,
    coalesce(sum(sold), 0)::BIGINT AS sold_units,
    coalesce(sum(added), 0)::BIGINT AS restocked_units,
    coalesce(sum(coalesce(closing, warehouse_quantity)), 0)::BIGINT AS closing_units,
    coalesce(sum(added::BIGINT * production_price), 0)::DOUBLE AS restock_cost,
    coalesce(sum(coalesce(closing, warehouse_quantity) * production_price), 0)::DOUBLE AS closing_value
FROM product_catalog
LEFT JOIN moves USING (category, sub_category, product)
GROUP BY ALL
