SELECT
    category, sub_category, product,
    coalesce(sum(production_price * quantity), 0)::DOUBLE AS total_cost,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue,
    (coalesce(sum(unit_price * quantity), 0) - coalesce(sum(production_price * quantity), 0))::DOUBLE AS profit
FROM order_history
WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
GROUP BY ALL
