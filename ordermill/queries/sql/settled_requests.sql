-- The valid requests, served under the shop's own restock policy.
WITH policies (reorder_factor, lot_factor) AS (VALUES (100, 1000))
SELECT * FROM {{stock_steps}}
