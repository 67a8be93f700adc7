WITH orders AS (
    SELECT *, date_trunc('month', min(order_datetime) OVER (PARTITION BY first_name, last_name))::DATE AS cohort_month
    FROM {{client_orders}}
), cohorts AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_datetime)::INTEGER AS months_since,
        count(DISTINCT (first_name, last_name)) AS active_clients,
        coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
    FROM orders
    GROUP BY ALL
), sizes AS (
    SELECT cohort_month, active_clients AS cohort_size FROM cohorts WHERE months_since = 0
)
SELECT cohort_month, months_since, active_clients, cohort_size, active_clients / cohort_size AS retention, total_revenue
FROM cohorts
JOIN sizes USING (cohort_month)
