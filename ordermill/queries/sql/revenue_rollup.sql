SELECT
    (3 - grouping(category) - grouping(sub_category) - grouping(product))::INTEGER AS depth,
    category, sub_category, product,
    count(*) AS order_count,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue,
    (coalesce(sum(unit_price * quantity), 0) - coalesce(sum(production_price * quantity), 0))::DOUBLE AS profit,
    profit / nullif(total_revenue, 0) AS margin
FROM order_history
WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
GROUP BY ROLLUP (category, sub_category, product)
HAVING count(*) > 0
