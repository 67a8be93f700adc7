SELECT
    CAST(CAST(order_datetime AS DATE) AS VARCHAR) AS date,
    dayname(order_datetime) AS weekday,
    hour(order_datetime)::INTEGER AS hour,
    count(*) AS order_count,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS revenue
FROM order_history
WHERE order_datetime IS NOT NULL
GROUP BY ALL
