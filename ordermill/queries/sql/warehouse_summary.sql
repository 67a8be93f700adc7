SELECT
    category, sub_category, product,
    coalesce(sum(new_warehouse_quantity), 0)::BIGINT AS total_added,
    (arg_max(production_price, seq) FILTER (production_price IS NOT NULL))::DOUBLE AS last_production_price
FROM restock_history
WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
