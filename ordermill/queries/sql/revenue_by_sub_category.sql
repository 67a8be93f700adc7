SELECT
    category,
    sub_category,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
FROM order_history
WHERE category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY ALL
