WITH marked AS (
    SELECT
        *,
        order_datetime > INTERVAL 30 MINUTE
            + lag(order_datetime) OVER (PARTITION BY first_name, last_name ORDER BY order_datetime) AS after_pause
    FROM {{client_orders}}
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY first_name, last_name ORDER BY order_datetime) AS pauses
    FROM marked
)
SELECT
    first_name,
    last_name,
    min(order_datetime) AS session_start,
    max(order_datetime) AS session_end,
    count(*) AS order_count,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
FROM numbered
GROUP BY first_name, last_name, pauses
