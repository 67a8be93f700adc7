SELECT
    CAST(CAST(order_datetime AS DATE) AS VARCHAR) AS date,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
FROM order_history
WHERE order_datetime IS NOT NULL
GROUP BY ALL
