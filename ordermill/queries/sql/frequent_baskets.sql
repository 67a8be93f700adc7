WITH RECURSIVE items AS MATERIALIZED {{basket_items}},
overall AS (SELECT count(DISTINCT basket) AS all_baskets FROM items),
occurrences AS (
    SELECT basket, [product] AS products FROM items
    UNION ALL
    SELECT basket, list_append(products, product) AS longer
    FROM occurrences JOIN items USING (basket), overall
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(3, all_baskets / 10000)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS basket_count, count(*) / all_baskets AS support
FROM occurrences, overall
WHERE len(products) > 1
GROUP BY products, all_baskets
