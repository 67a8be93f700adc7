SELECT
    category, sub_category, product,
    (arg_max(production_price, seq) FILTER (production_price IS NOT NULL))::DOUBLE AS production_price,
    arg_max(new_warehouse_quantity, seq) FILTER (new_warehouse_quantity IS NOT NULL) AS current_stock,
    coalesce(current_stock < 100, false) AS low_stock
FROM restock_history
WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
GROUP BY category, sub_category, product
