SELECT
    ship_mode,
    count(*) AS order_count,
    round_even(count(*)::DOUBLE / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS percentage
FROM order_history
WHERE ship_mode IS NOT NULL
GROUP BY ship_mode
