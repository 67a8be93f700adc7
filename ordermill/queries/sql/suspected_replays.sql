SELECT
    seq,
    min(seq) OVER copies AS first_seq,
    row_number() OVER copies AS copy_number,
    product,
    (unit_price * quantity)::DOUBLE AS revenue
FROM order_history
WINDOW copies AS (
    PARTITION BY
        first_name, last_name, product, category, sub_category, quantity, unit_price, production_price,
        method_of_payment, ship_mode, ship_type, order_datetime
    ORDER BY seq
)
QUALIFY copy_number > 1
