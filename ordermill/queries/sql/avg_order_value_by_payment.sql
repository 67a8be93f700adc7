SELECT
    method_of_payment,
    round_even(sum(unit_price * quantity)::DOUBLE / count(unit_price * quantity) * 100, 0) / 100 AS avg_order_value
FROM order_history
WHERE method_of_payment IS NOT NULL
GROUP BY ALL
