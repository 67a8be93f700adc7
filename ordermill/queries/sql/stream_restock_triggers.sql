SELECT restocks.seq AS restock_seq, orders.seq AS order_seq, restocks.product, new_warehouse_quantity, quantity
FROM {{valid_restocks}} AS restocks
LEFT JOIN {{valid_orders}} AS orders
    ON orders.category = restocks.category
    AND orders.sub_category = restocks.sub_category
    AND orders.product = restocks.product
    AND orders.warehouse_quantity = restocks.new_warehouse_quantity
    AND abs(epoch_us(orders.published_at) - epoch_us(restocks.published_at)) <= 60000000
