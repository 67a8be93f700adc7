SELECT
    seq,
    orders.product,
    CASE
        WHEN catalog.product IS NULL THEN 'unknown_product'
        WHEN unit_price + orders.production_price + price + catalog.production_price IS NULL THEN 'missing_price'
        WHEN unit_price <> price THEN 'price_differs'
        WHEN orders.production_price <> catalog.production_price THEN 'cost_differs'
        WHEN unit_price < orders.production_price THEN 'below_cost'
    END AS finding,
    unit_price,
    orders.production_price,
    price AS catalog_price,
    ((unit_price - price) * quantity)::DOUBLE AS overcharge
FROM {{valid_orders}} AS orders
LEFT JOIN product_catalog AS catalog USING (category, sub_category, product)
WHERE finding IS NOT NULL
