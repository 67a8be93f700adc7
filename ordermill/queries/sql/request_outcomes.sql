-- What became of each request, with the figures of its order event.
SELECT seq, product, 'accepted' AS outcome, unit_price, production_price, warehouse_quantity FROM {{fulfil_orders}}
UNION ALL
SELECT seq, product, reason, NULL, NULL, NULL FROM {{request_rejects}}
