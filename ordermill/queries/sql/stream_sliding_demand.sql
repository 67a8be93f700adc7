SELECT
    category,
    time_bucket(INTERVAL 6 HOUR, order_datetime) - to_hours(shift) AS window_start,
    count(*) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
FROM order_history, range(0, 24, 6) AS shifts (shift)
WHERE category IS NOT NULL AND order_datetime IS NOT NULL
GROUP BY ALL
