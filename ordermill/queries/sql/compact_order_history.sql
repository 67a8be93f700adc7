SELECT
    coalesce(strftime(order_datetime, '%Y-%m'), 'unknown') AS order_month,
    count(*) AS order_count,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
FROM order_history
GROUP BY ALL
