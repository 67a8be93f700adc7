SELECT
    category,
    sub_category,
    row_number() OVER (PARTITION BY category, sub_category ORDER BY profit DESC, product)::INTEGER AS position,
    product, total_revenue, profit
FROM {{profit_by_product_category}}
QUALIFY position <= 5
