WITH readings AS (
    SELECT category, sub_category, product, published_at, seq, warehouse_quantity AS stock, 'orders-topic' AS topic
    FROM {{valid_orders}}
    UNION ALL
    SELECT category, sub_category, product, published_at, seq, new_warehouse_quantity, 'warehouse_topic'
    FROM {{valid_restocks}}
)
SELECT
    category, sub_category, product, stock AS live_stock, published_at AS reported_at, topic, stock < 100 AS low_stock
FROM readings
WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL AND stock IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY category, sub_category, product ORDER BY published_at DESC, topic = 'orders-topic' DESC, seq DESC
)
