SELECT seq, category, sub_category, product, quantity, accepted, old_stock, new_stock, restocked
FROM {{settled_requests}}
