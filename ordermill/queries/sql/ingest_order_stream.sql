SELECT * EXCLUDE (published_at, warehouse_quantity, ship_mode_price, ship_type_price) FROM {{valid_orders}}
