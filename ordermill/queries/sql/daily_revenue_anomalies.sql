WITH daily AS (
    SELECT *, (revenue * 100)::DOUBLE AS cents, dayofweek(order_date) AS weekday FROM {{daily_category_revenue}}
), centred AS (
    SELECT *, median(cents) OVER (PARTITION BY category, weekday) AS usual FROM daily
), measured AS (
    SELECT *, median(abs(cents - usual)) OVER (PARTITION BY category, weekday) AS deviation FROM centred
)
SELECT
    category,
    order_date,
    revenue::DOUBLE AS total_revenue,
    usual / 100 AS usual_revenue,
    deviation / 100 AS spread,
    abs(cents - usual) > 5 * deviation AS is_anomaly
FROM measured
