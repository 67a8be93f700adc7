WITH monthly AS (
    SELECT
        category, sub_category, product,
        date_trunc('month', order_datetime)::DATE AS order_month,
        sum(quantity) AS units,
        sum(unit_price * quantity) AS revenue
    FROM order_history
    WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
        AND order_datetime IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
    GROUP BY ALL
), before AS (
    SELECT
        category, sub_category, product,
        (order_month + INTERVAL 1 MONTH)::DATE AS order_month,
        units AS old_units,
        revenue AS old_revenue
    FROM monthly
), compared AS (
    SELECT
        *,
        round_even((old_revenue * 100)::BIGINT * ((units - old_units)::DOUBLE / old_units::DOUBLE), 0)::BIGINT
            * 0.01 AS volume
    FROM monthly FULL JOIN before USING (category, sub_category, product, order_month)
)
SELECT
    category,
    order_month,
    coalesce(sum(old_revenue), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
    coalesce(sum(revenue - old_revenue - volume), 0)::DOUBLE AS price_effect,
    coalesce(sum(revenue) FILTER (old_units IS NULL), 0)::DOUBLE AS gained_products_effect,
    coalesce(sum(-old_revenue) FILTER (units IS NULL), 0)::DOUBLE AS lost_products_effect,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM compared
WHERE order_month <= (SELECT max(order_datetime)::DATE FROM order_history)
GROUP BY ALL
