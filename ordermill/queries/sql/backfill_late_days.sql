WITH orders AS (
    SELECT *, false AS added FROM order_history
    UNION ALL
    SELECT *, true FROM {{ingest_order_stream}}
)
SELECT
    order_datetime::DATE AS order_date,
    count(*) AS order_count,
    count(*) FILTER (added) AS added_orders,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS total_revenue,
    sum(unit_price * quantity)::DOUBLE / count(unit_price * quantity) AS avg_order_value,
    CASE WHEN bool_and(added) THEN 'new' WHEN bool_or(added) THEN 'corrected' ELSE 'kept' END AS status
FROM orders
WHERE order_datetime IS NOT NULL
GROUP BY ALL
