WITH arrivals AS (
    SELECT * REPLACE ((0, seq) AS seq) FROM order_history
    UNION ALL
    SELECT * REPLACE ((1, seq) AS seq) FROM {{ingest_order_stream}}
)
SELECT * FROM (WITH order_history AS (SELECT * FROM arrivals) SELECT * FROM {{sales_by_product}})
