-- Every message of both topics, with the reason if it is invalid.
WITH messages AS (
    SELECT
        'orders-topic' AS topic,
        *,
        [
            'first_name', 'last_name', 'product', 'category', 'sub_category',
            'method_of_payment', 'ship_mode', 'ship_type', 'date_of_order'
        ] AS texts,
        ['quantity'] AS integers,
        ['unit_price', 'production_price'] AS prices
    FROM order_messages
    UNION ALL
    SELECT
        'warehouse_topic',
        *,
        ['category', 'sub_category', 'product'],
        ['old_warehouse_quantity', 'new_warehouse_quantity'],
        ['production_price']
    FROM restock_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM messages
)
SELECT
    topic, seq, published_at, payload, body,
    CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT list_has_all(json_keys(body), texts || integers || prices) THEN 'missing_field'
        WHEN list_contains(
            [json_type(body, f) IN ('NULL', 'VARCHAR') FOR f IN texts]
            || [
                json_type(body, f) = 'NULL'
                OR (json_type(body, f) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body ->> f AS BIGINT) IS NOT NULL)
                FOR f IN integers
            ]
            || [
                json_type(body, f) = 'NULL'
                OR (
                    json_type(body, f) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND (TRY_CAST(body ->> f AS DECIMAL(12, 2)) = TRY_CAST(body ->> f AS DECIMAL(38, 20))) IS TRUE
                )
                FOR f IN prices
            ],
            false
        ) THEN 'wrong_type'
    END AS reason
FROM parsed
