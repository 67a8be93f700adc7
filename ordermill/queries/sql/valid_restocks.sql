-- The fields of the valid messages on the warehouse topic.
SELECT
    seq,
    published_at,
    nullif(body ->> 'category', '') AS category,
    nullif(body ->> 'sub_category', '') AS sub_category,
    nullif(body ->> 'product', '') AS product,
    TRY_CAST(body ->> 'production_price' AS DECIMAL(12, 2)) AS production_price,
    TRY_CAST(body ->> 'old_warehouse_quantity' AS BIGINT) AS old_warehouse_quantity,
    TRY_CAST(body ->> 'new_warehouse_quantity' AS BIGINT) AS new_warehouse_quantity
FROM {{checked_messages}}
WHERE topic = 'warehouse_topic' AND reason IS NULL
