WITH weekly AS (
    SELECT product, date_trunc('week', order_datetime)::DATE AS week_start, sum(quantity)::BIGINT AS units
    FROM order_history
    WHERE product IS NOT NULL AND order_datetime IS NOT NULL AND quantity > 0
    GROUP BY ALL
), gains AS (
    SELECT this.*, coalesce(earlier.units, 0) AS previous_units, this.units - previous_units AS gain
    FROM weekly AS this
    LEFT JOIN weekly AS earlier ON earlier.product = this.product AND earlier.week_start = this.week_start - 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, product)::INTEGER AS position,
    product, units, previous_units, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 10
