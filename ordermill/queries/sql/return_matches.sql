WITH trades AS (
    SELECT *, sum(greatest(-quantity, 0)) OVER (PARTITION BY first_name, last_name, product ORDER BY order_datetime, seq) AS returned
    FROM order_history
)
SELECT
    back.seq,
    back.first_name,
    back.last_name,
    back.product,
    (-back.unit_price * back.quantity)::DOUBLE AS refund,
    bought.seq AS purchase_seq,
    (back.order_datetime::DATE - bought.order_datetime::DATE)::INTEGER AS days_kept,
    CASE
        WHEN bought.seq IS NULL THEN 'no_purchase'
        WHEN back.returned - bought.returned > bought.quantity THEN 'more_than_bought'
        WHEN back.unit_price > bought.unit_price THEN 'dearer_than_bought'
        WHEN days_kept > 30 THEN 'late'
        ELSE 'ok'
    END AS finding
FROM trades AS back
LEFT JOIN trades AS bought
    ON bought.first_name = back.first_name AND bought.last_name = back.last_name AND bought.product = back.product
    AND bought.quantity > 0
    AND (
        bought.order_datetime < back.order_datetime
        OR (bought.order_datetime = back.order_datetime AND bought.seq < back.seq)
    )
WHERE back.quantity < 0 AND back.first_name IS NOT NULL AND back.last_name IS NOT NULL
    AND back.product IS NOT NULL AND back.order_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY back.seq ORDER BY bought.order_datetime DESC, bought.seq DESC) = 1
