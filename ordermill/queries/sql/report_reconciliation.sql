WITH reports (report) AS (
    VALUES
        ('sales_by_product'), ('revenue_by_product'), ('sales_heatmap'), ('revenue_by_day'), ('client_stats'),
        ('revenue_by_sub_category'), ('profit_by_product_category')
), judged AS (
    SELECT
        report,
        seq,
        unit_price * quantity AS revenue,
        CASE
            WHEN report IN ('sales_by_product', 'revenue_by_product') THEN product IS NULL
            WHEN report IN ('sales_heatmap', 'revenue_by_day') THEN order_datetime IS NULL
            WHEN report = 'client_stats' THEN first_name IS NULL OR last_name IS NULL
            WHEN report = 'revenue_by_sub_category' THEN category IS NULL OR sub_category IS NULL
            ELSE category IS NULL OR sub_category IS NULL OR product IS NULL
        END AS dropped
    FROM reports
    LEFT JOIN order_history ON true
)
SELECT
    report,
    coalesce(sum(revenue) FILTER (NOT dropped), 0)::DOUBLE AS reported_revenue,
    count(seq) FILTER (dropped) AS dropped_orders,
    coalesce(sum(revenue) FILTER (dropped), 0)::DOUBLE AS dropped_revenue
FROM judged
GROUP BY report
