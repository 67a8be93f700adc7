SELECT
    product,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue,
    (arg_min(unit_price, seq) FILTER (unit_price IS NOT NULL))::DOUBLE AS unit_price
FROM order_history
WHERE product IS NOT NULL
GROUP BY ALL
