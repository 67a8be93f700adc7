WITH daily AS (
    SELECT category, sub_category, product, sum(quantity) AS units
    FROM {{recent_sales}}
    WHERE age < 91
    GROUP BY category, sub_category, product, age
), demand AS (
    SELECT
        category, sub_category, product, max_order_quantity, production_price,
        coalesce(sum(units), 0) / 91 AS daily_units,
        sqrt(coalesce(91 * sum(units * units) - sum(units) * sum(units), 0)) / 91 AS daily_deviation
    FROM product_catalog LEFT JOIN daily USING (category, sub_category, product)
    WHERE max_order_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT
    category, sub_category, product, daily_units, daily_deviation,
    100 * max_order_quantity AS reorder_point,
    greatest(ceil(daily_units * 7 + daily_deviation * (2.33::DOUBLE * sqrt(7)))::BIGINT, max_order_quantity)
        AS suggested_point,
    ((reorder_point - suggested_point) * production_price)::DOUBLE AS freed_capital
FROM demand
