WITH order_history AS {{valid_orders}}, restock_history AS {{valid_restocks}}
SELECT * FROM {{refresh_dashboard}}
