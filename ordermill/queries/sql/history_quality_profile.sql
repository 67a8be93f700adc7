WITH columns AS (
    SELECT
        column_name,
        column_type = 'VARCHAR' AS is_text,
        column_name IN ('quantity', 'unit_price', 'production_price') AS is_number
    FROM (DESCRIBE order_history)
    WHERE column_name <> 'seq'
), cells AS (
    SELECT *, true AS is_cell
    FROM (SELECT COLUMNS(* EXCLUDE (seq))::VARCHAR FROM order_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(is_cell) AS row_count,
    count(is_cell) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(is_text, count(DISTINCT lower(trim(value, ' '))), NULL) AS folded_count,
    if(is_number, count(*) FILTER (TRY_CAST(value AS DOUBLE) <= 0), NULL) AS non_positive_count
FROM columns
LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text, is_number
