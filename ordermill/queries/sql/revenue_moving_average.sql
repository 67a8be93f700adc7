WITH daily AS {{daily_category_revenue}},
calendar AS (
    SELECT category, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM daily
    GROUP BY category
), series AS (
    SELECT category, order_date, coalesce(revenue, 0) AS revenue
    FROM calendar
    LEFT JOIN daily USING (category, order_date)
)
SELECT
    category,
    order_date,
    revenue::DOUBLE AS total_revenue,
    avg(revenue) OVER (PARTITION BY category ORDER BY order_date ROWS 6 PRECEDING) AS moving_average,
    (sum(revenue) OVER (PARTITION BY category ORDER BY order_date))::DOUBLE AS running_revenue
FROM series
