WITH settled AS {{settled_requests}}
SELECT
    'orders-topic' AS topic, seq, category, sub_category, product, production_price,
    quantity, NULL::BIGINT AS stock_before, new_stock AS stock_after
FROM settled
WHERE accepted
UNION ALL
SELECT 'warehouse_topic', seq, category, sub_category, product, production_price, NULL, old_stock, new_stock
FROM settled
WHERE restocked
