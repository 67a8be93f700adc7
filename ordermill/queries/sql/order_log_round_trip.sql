SELECT
    row_number() OVER (ORDER BY order_history.seq) AS seq,
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(product, '') AS product,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    quantity,
    unit_price,
    production_price,
    nullif(method_of_payment, '') AS method_of_payment,
    nullif(ship_mode, '') AS ship_mode,
    nullif(ship_type, '') AS ship_type,
    date_trunc('second', order_datetime) AS order_datetime
FROM order_history
