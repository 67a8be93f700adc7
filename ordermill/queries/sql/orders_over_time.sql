SELECT
    CAST(CAST(order_datetime AS DATE) AS VARCHAR) AS date,
    count(*) AS order_count
FROM order_history
WHERE order_datetime IS NOT NULL
GROUP BY ALL
