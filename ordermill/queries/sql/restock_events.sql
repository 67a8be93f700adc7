SELECT
    seq, category, sub_category, product, production_price,
    old_stock AS old_warehouse_quantity, new_stock AS new_warehouse_quantity
FROM {{settled_requests}}
WHERE restocked
