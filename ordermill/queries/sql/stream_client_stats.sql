WITH order_history AS {{valid_orders}}
SELECT * FROM {{client_stats}}
