SELECT
    row_number() OVER (ORDER BY restock_history.seq) AS seq,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    nullif(product, '') AS product,
    production_price,
    old_warehouse_quantity,
    new_warehouse_quantity
FROM restock_history
