WITH weekly AS (
    SELECT category, date_trunc('week', order_date)::DATE AS week_start, sum(revenue) AS revenue
    FROM {{daily_category_revenue}}
    GROUP BY ALL
)
SELECT
    this.category,
    this.week_start,
    this.revenue::DOUBLE AS total_revenue,
    this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.week_start), 0) AS revenue_share,
    coalesce(earlier.revenue, 0)::DOUBLE AS previous_revenue,
    CASE WHEN earlier.revenue > 0 THEN (this.revenue - earlier.revenue) / earlier.revenue END AS growth
FROM weekly AS this
LEFT JOIN weekly AS earlier ON earlier.category = this.category AND earlier.week_start = this.week_start - 7
