WITH readings AS (
    SELECT
        *,
        lag(seq) OVER by_arrival AS previous_seq,
        lag(warehouse_quantity) OVER by_arrival AS previous_stock,
        previous_stock - quantity AS remaining
    FROM {{valid_orders}} AS orders
    JOIN (SELECT category, sub_category, product, max_order_quantity FROM product_catalog) AS limits
        USING (category, sub_category, product)
    WHERE quantity IS NOT NULL AND warehouse_quantity IS NOT NULL AND max_order_quantity IS NOT NULL
    WINDOW by_arrival AS (PARTITION BY category, sub_category, product ORDER BY seq)
)
SELECT
    seq, category, sub_category, product, previous_seq, previous_stock,
    remaining + if(remaining < 100 * max_order_quantity, 1000 * max_order_quantity, 0) AS expected_stock,
    warehouse_quantity AS reported_stock
FROM readings
WHERE reported_stock <> expected_stock
