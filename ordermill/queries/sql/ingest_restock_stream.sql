SELECT 'history' AS source, * FROM restock_history
UNION ALL
SELECT 'topic', * EXCLUDE (published_at) FROM {{valid_restocks}}
