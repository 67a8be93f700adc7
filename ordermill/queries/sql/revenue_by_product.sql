SELECT
    product,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
FROM order_history
WHERE product IS NOT NULL
GROUP BY ALL
