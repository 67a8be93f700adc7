WITH centred AS (
    SELECT
        category, sub_category, product,
        ln(sales / quantity) - avg(ln(sales / quantity)) OVER same_product AS x,
        ln(quantity) - avg(ln(quantity)) OVER same_product AS y
    FROM past_sales
    WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
        AND quantity > 0 AND sales > 0 AND isfinite(sales)
    WINDOW same_product AS (PARTITION BY category, sub_category, product)
)
SELECT
    category,
    sub_category,
    count(*) AS line_count,
    count(DISTINCT product) AS product_count,
    CASE WHEN sum(x * x) >= 0.000001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
