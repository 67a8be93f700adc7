SELECT
    first_name,
    last_name,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue,
    count(order_datetime) AS order_count
FROM order_history
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY ALL
