-- The orders that have a time and a positive quantity, with their age in days at the latest order.
SELECT *, ((SELECT max(order_datetime)::DATE FROM order_history) - order_datetime::DATE)::INTEGER AS age
FROM order_history
WHERE order_datetime IS NOT NULL AND quantity > 0
