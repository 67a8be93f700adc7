WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY category, sub_category, product ORDER BY seq)
        - row_number() OVER (PARTITION BY category, sub_category, product, unit_price ORDER BY seq) AS island
    FROM order_history
    WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL AND unit_price IS NOT NULL
), periods AS (
    SELECT
        category, sub_category, product, unit_price, island,
        min(seq) AS from_seq, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM islands
    GROUP BY ALL
)
SELECT
    category, sub_category, product, from_seq,
    lead(from_seq) OVER by_arrival AS next_seq,
    unit_price,
    lag(unit_price) OVER by_arrival AS previous_price,
    order_count, total_quantity
FROM periods
WINDOW by_arrival AS (PARTITION BY category, sub_category, product ORDER BY from_seq)
