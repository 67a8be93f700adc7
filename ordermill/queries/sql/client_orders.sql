-- The orders that have both names and a time, with their age in days at the latest of them.
SELECT *, (max(order_datetime::DATE) OVER () - order_datetime::DATE)::INTEGER AS age
FROM order_history
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND order_datetime IS NOT NULL
