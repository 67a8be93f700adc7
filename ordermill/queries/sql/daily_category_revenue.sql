-- Exact revenue per category and date with an order.
SELECT category, order_datetime::DATE AS order_date, coalesce(sum(unit_price * quantity), 0) AS revenue
FROM order_history
WHERE category IS NOT NULL AND order_datetime IS NOT NULL
GROUP BY ALL
