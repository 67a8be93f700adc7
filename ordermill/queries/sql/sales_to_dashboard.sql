WITH product_catalog AS {{catalog_from_past_sales}}
SELECT
    category, sub_category, product,
    coalesce(sum(production_price * quantity), 0)::DOUBLE AS total_cost,
    coalesce(sum(price * quantity), 0)::DOUBLE AS total_revenue,
    (coalesce(sum(price * quantity), 0) - coalesce(sum(production_price * quantity), 0))::DOUBLE AS profit,
    (sum(new_stock) FILTER (restocked))::BIGINT AS total_added,
    arg_max(new_stock, seq) FILTER (restocked) AS current_stock
FROM {{settled_requests}}
WHERE accepted AND '' NOT IN (category, sub_category, product, ship_mode, ship_type)
GROUP BY ALL
