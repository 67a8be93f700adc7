WITH delays AS (
    SELECT
        (published_at::DATE - order_datetime::DATE)::INTEGER AS days_late,
        count(*) AS order_count,
        coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
    FROM {{valid_orders}}
    WHERE order_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(order_count) OVER (ORDER BY days_late) / sum(order_count) OVER () AS cumulative_share FROM delays
