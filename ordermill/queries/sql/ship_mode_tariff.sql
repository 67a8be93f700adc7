WITH modes AS (
    SELECT ship_mode, min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq))::INTEGER AS position
    FROM past_sales
    WHERE ship_mode IS NOT NULL
    GROUP BY ship_mode
)
SELECT *, CAST([3, 0, 7, 15][position] AS DECIMAL(12, 2)) AS price FROM modes
