-- The valid requests, served one by one under each of the surrounding statement's `policies`.
WITH RECURSIVE requests AS MATERIALIZED {{valid_requests}},
steps AS (
    SELECT
        reorder_factor, lot_factor, product_id, 0::BIGINT AS step,
        false AS accepted, false AS restocked, warehouse_quantity AS old_stock, warehouse_quantity AS new_stock
    FROM requests, policies
    WHERE step = 1
    UNION ALL
    SELECT
        reorder_factor, lot_factor, steps.product_id, requests.step,
        quantity <= new_stock AS fits,
        fits AND new_stock - quantity < reorder_factor * max_order_quantity AS runs_low,
        new_stock,
        new_stock - if(fits, quantity, 0) + if(runs_low, lot_factor * max_order_quantity, 0)
    FROM steps
    JOIN requests ON requests.product_id = steps.product_id AND requests.step = steps.step + 1
)
SELECT * FROM requests JOIN steps USING (product_id, step)
