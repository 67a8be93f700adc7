SELECT
    CAST(CAST(order_datetime AS DATE) AS VARCHAR) AS date,
    sum(unit_price * quantity)::DOUBLE / count(unit_price * quantity) AS avg_order_value
FROM order_history
WHERE order_datetime IS NOT NULL
GROUP BY ALL
