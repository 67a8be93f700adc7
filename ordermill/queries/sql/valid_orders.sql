-- The fields of the valid messages on the order topic.
SELECT
    seq,
    published_at,
    nullif(body ->> 'first_name', '') AS first_name,
    nullif(body ->> 'last_name', '') AS last_name,
    nullif(body ->> 'product', '') AS product,
    nullif(body ->> 'category', '') AS category,
    nullif(body ->> 'sub_category', '') AS sub_category,
    TRY_CAST(body ->> 'quantity' AS BIGINT) AS quantity,
    TRY_CAST(body ->> 'unit_price' AS DECIMAL(12, 2)) AS unit_price,
    TRY_CAST(body ->> 'production_price' AS DECIMAL(12, 2)) AS production_price,
    nullif(body ->> 'method_of_payment', '') AS method_of_payment,
    nullif(body ->> 'ship_mode', '') AS ship_mode,
    nullif(body ->> 'ship_type', '') AS ship_type,
    CASE
        WHEN regexp_full_match(body ->> 'date_of_order', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN try_strptime(body ->> 'date_of_order', '%Y-%m-%dT%H:%M:%S')
    END AS order_datetime,
    CASE
        WHEN json_type(body, 'warehouse_quantity') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> 'warehouse_quantity' AS BIGINT)
    END AS warehouse_quantity,
    CASE
        WHEN json_type(body, 'ship_mode_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND TRY_CAST(body ->> 'ship_mode_price' AS DECIMAL(38, 20)) % 0.01 = 0
        THEN TRY_CAST(body ->> 'ship_mode_price' AS DECIMAL(12, 2))
    END AS ship_mode_price,
    CASE
        WHEN json_type(body, 'ship_type_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND TRY_CAST(body ->> 'ship_type_price' AS DECIMAL(38, 20)) % 0.01 = 0
        THEN TRY_CAST(body ->> 'ship_type_price' AS DECIMAL(12, 2))
    END AS ship_type_price
FROM {{checked_messages}}
WHERE topic = 'orders-topic' AND reason IS NULL
