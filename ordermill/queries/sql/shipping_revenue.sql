SELECT
    ship_mode,
    ship_type,
    count(*) AS order_count,
    coalesce(sum(unit_price * quantity), 0)::DOUBLE AS goods_revenue,
    (coalesce(sum(ship_mode_price), 0) + coalesce(sum(ship_type_price), 0))::DOUBLE AS shipping_revenue,
    sum(modes.price + types.price)::DOUBLE AS tariff_revenue,
    CASE
        WHEN tariff_revenue IS NOT NULL
        THEN count(*) FILTER (ship_mode_price <> modes.price OR ship_type_price <> types.price)
    END AS off_tariff_orders
FROM {{valid_orders}} AS orders
LEFT JOIN ship_modes AS modes USING (ship_mode)
LEFT JOIN ship_types AS types USING (ship_type)
WHERE ship_mode IS NOT NULL AND ship_type IS NOT NULL
GROUP BY ship_mode, ship_type
