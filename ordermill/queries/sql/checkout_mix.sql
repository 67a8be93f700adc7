SELECT
    method_of_payment, ship_mode, ship_type,
    count(*) AS order_count,
    count(DISTINCT (first_name, last_name)) FILTER (first_name IS NOT NULL AND last_name IS NOT NULL) AS client_count,
    sum(unit_price * quantity)::DOUBLE / count(unit_price * quantity) AS avg_order_value
FROM order_history
WHERE method_of_payment IS NOT NULL AND ship_mode IS NOT NULL AND ship_type IS NOT NULL
GROUP BY CUBE (method_of_payment, ship_mode, ship_type)
HAVING count(*) > 0
