WITH demand AS (
    SELECT category, sub_category, product, sum(quantity)::BIGINT AS units
    FROM {{recent_sales}}
    WHERE age < 28
    GROUP BY ALL
), stock AS (
    SELECT *, warehouse_quantity - 100 * max_order_quantity AS surplus FROM product_catalog
)
SELECT
    category, sub_category, product, warehouse_quantity,
    coalesce(units, 0) AS recent_units,
    28 * warehouse_quantity / units AS days_of_cover,
    28 * if(surplus < 0, 0, surplus) / units AS days_to_reorder
FROM stock
LEFT JOIN demand USING (category, sub_category, product)
