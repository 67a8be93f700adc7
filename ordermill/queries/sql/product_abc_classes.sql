WITH products AS (
    SELECT category, sub_category, product, sum(unit_price * quantity) AS revenue
    FROM order_history
    WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS through, sum(revenue) OVER () AS overall
    FROM products
    WINDOW best AS (ORDER BY revenue DESC, category, sub_category, product)
)
SELECT
    category, sub_category, product,
    revenue::DOUBLE AS total_revenue,
    position,
    through / overall AS cumulative_share,
    CASE
        WHEN through - revenue < 0.8 * overall THEN 'A'
        WHEN through - revenue < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
