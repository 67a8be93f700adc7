SELECT
    seq, first_name, last_name, address, phone_number, email, product, quantity, price AS unit_price,
    production_price, category, sub_category, new_stock AS warehouse_quantity, ship_mode, ship_mode_price,
    ship_type, ship_type_price, method_of_payment, date_of_order
FROM {{settled_requests}}
WHERE accepted
