SELECT
    product,
    count(*) AS express_order_count
FROM order_history
WHERE product IS NOT NULL AND lower(ship_mode) = 'same day'
GROUP BY ALL
ORDER BY express_order_count DESC, product
LIMIT 10
