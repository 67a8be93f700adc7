-- The distinct products that each client ordered on each date.
SELECT DISTINCT dense_rank() OVER (ORDER BY first_name, last_name, age) AS basket, product
FROM {{client_orders}}
WHERE product IS NOT NULL
