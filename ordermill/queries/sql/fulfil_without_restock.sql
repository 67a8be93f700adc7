WITH policies (reorder_factor, lot_factor) AS (VALUES (0, 0))
SELECT
    category, sub_category, product,
    count(*) FILTER (accepted) AS accepted_orders,
    count(*) FILTER (NOT accepted) AS refused_orders,
    min(seq) FILTER (NOT accepted) AS first_refused_seq,
    arg_max(new_stock, seq) AS closing_stock,
    sum(if(accepted, 0, quantity) * price)::DOUBLE AS lost_revenue
FROM {{stock_steps}}
GROUP BY ALL
