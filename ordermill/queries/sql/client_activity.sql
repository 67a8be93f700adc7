-- Each client's recency, frequency and spend.
SELECT
    first_name,
    last_name,
    min(age) AS recency_days,
    count(*) AS order_count,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue
FROM {{client_orders}}
GROUP BY ALL
