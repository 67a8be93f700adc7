WITH stats AS (
    SELECT
        category, sub_category, product,
        max(quantity) AS max_order_quantity,
        round(avg(sales / quantity) FILTER (isfinite(sales / quantity)) * 1e9)::HUGEINT AS nanos
    FROM past_sales
    WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT *, CAST(round_even(nanos / 1e7, 0) / 100 AS DECIMAL(12, 2)) AS price FROM stats
)
SELECT
    category, sub_category, product, max_order_quantity, price,
    max_order_quantity * 100 AS warehouse_quantity,
    CAST(round_even(price::DOUBLE * 0.75 * 100, 0) / 100 AS DECIMAL(12, 2)) AS production_price
FROM priced
