WITH halves AS (
    SELECT *, 2 * seq::HUGEINT > (SELECT min(seq)::HUGEINT + max(seq) FROM order_requests) AS after_edit
    FROM order_requests
),
edit AS (SELECT * FROM product_catalog),
first_catalog AS {{catalog_from_past_sales}},
saved AS (
    WITH product_catalog AS (SELECT * FROM first_catalog), order_requests AS (SELECT * FROM halves WHERE NOT after_edit)
    SELECT * FROM {{catalog_snapshot}}
),
second_catalog AS (
    SELECT
        category, sub_category, product,
        coalesce(edit.max_order_quantity, saved.max_order_quantity) AS max_order_quantity,
        coalesce(edit.price, saved.price) AS price,
        coalesce(edit.warehouse_quantity, saved.warehouse_quantity) AS warehouse_quantity,
        coalesce(edit.production_price, saved.production_price) AS production_price
    FROM edit LEFT JOIN saved USING (category, sub_category, product)
),
earlier AS (
    WITH product_catalog AS (SELECT * FROM first_catalog), order_requests AS (SELECT * FROM halves WHERE NOT after_edit)
    SELECT *, false AS after_edit FROM {{request_outcomes}}
),
later AS (
    WITH product_catalog AS (SELECT * FROM second_catalog), order_requests AS (SELECT * FROM halves WHERE after_edit)
    SELECT *, true AS after_edit FROM {{request_outcomes}}
)
SELECT seq, product, after_edit, outcome, unit_price, production_price, warehouse_quantity
FROM (SELECT * FROM earlier UNION ALL SELECT * FROM later)
