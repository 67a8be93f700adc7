SELECT
    seq, published_at, category, sub_category, product,
    if(new_warehouse_quantity < 100, 'low', 'recovered') AS alert,
    new_warehouse_quantity AS stock
FROM {{valid_restocks}}
WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL AND stock IS NOT NULL
QUALIFY alert <> lag(alert, 1, 'recovered') OVER (PARTITION BY category, sub_category, product ORDER BY seq)
