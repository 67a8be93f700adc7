WITH restock_history AS {{valid_restocks}}
SELECT category, sub_category, product, total_added, production_price, current_stock, low_stock
FROM {{warehouse_summary}} AS summary
JOIN {{warehouse_stock}} AS stock USING (category, sub_category, product)
