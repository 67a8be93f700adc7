WITH events AS (
    SELECT category, sub_category, product, published_at, true AS is_order, seq, warehouse_quantity AS stock, quantity
    FROM {{valid_orders}}
    UNION ALL
    SELECT category, sub_category, product, published_at, false, seq, new_warehouse_quantity, NULL
    FROM {{valid_restocks}}
),
clock AS (
    SELECT max(published_at) AS latest
    FROM (SELECT published_at FROM order_messages UNION ALL SELECT published_at FROM restock_messages)
),
held AS (
    SELECT
        category, sub_category, product, stock,
        epoch_us(lead(published_at, 1, latest) OVER (
            PARTITION BY category, sub_category, product ORDER BY published_at NULLS FIRST, is_order, seq
        )) - epoch_us(published_at) AS micros
    FROM events, clock
    WHERE stock IS NOT NULL
),
levels AS (
    SELECT
        category, sub_category, product,
        sum(stock::HUGEINT * micros)::DOUBLE / nullif(sum(micros), 0) AS average_stock,
        sum(if(stock < 100, micros, 0))::DOUBLE / nullif(sum(micros), 0) AS low_share
    FROM held
    GROUP BY ALL
),
sold AS (
    SELECT category, sub_category, product, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_units
    FROM events
    GROUP BY ALL
)
SELECT *, if(average_stock > 0, sold_units / average_stock, NULL) AS turnover
FROM levels JOIN sold USING (category, sub_category, product)
