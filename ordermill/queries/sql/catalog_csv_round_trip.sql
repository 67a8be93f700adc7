SELECT * REPLACE (
    nullif(category, '') AS category, nullif(sub_category, '') AS sub_category, nullif(product, '') AS product
)
FROM product_catalog
