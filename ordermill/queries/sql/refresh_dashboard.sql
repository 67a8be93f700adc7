WITH totals (report, row_count, total) AS (
    SELECT 'sales_by_product', count(*), sum(total_revenue) FROM {{sales_by_product}}
    UNION ALL SELECT 'orders_over_time', count(*), sum(order_count) FROM {{orders_over_time}}
    UNION ALL SELECT 'orders_by_hour', count(*), sum(order_count) FROM {{orders_by_hour}}
    UNION ALL SELECT 'sales_heatmap', count(*), sum(revenue) FROM {{sales_heatmap}}
    UNION ALL SELECT 'revenue_by_day', count(*), sum(total_revenue) FROM {{revenue_by_day}}
    UNION ALL SELECT 'revenue_by_product', count(*), sum(total_revenue) FROM {{revenue_by_product}}
    UNION ALL SELECT 'avg_order_value', count(*), sum(avg_order_value) FROM {{avg_order_value}}
    UNION ALL SELECT 'client_stats', count(*), sum(total_revenue) FROM {{client_stats}}
    UNION ALL SELECT 'profit_by_product_category', count(*), sum(profit) FROM {{profit_by_product_category}}
    UNION ALL SELECT 'orders_by_ship_mode', count(*), sum(order_count) FROM {{orders_by_ship_mode}}
    UNION ALL SELECT 'orders_by_ship_type', count(*), sum(order_count) FROM {{orders_by_ship_type}}
    UNION ALL SELECT 'avg_order_value_by_payment', count(*), sum(avg_order_value) FROM {{avg_order_value_by_payment}}
    UNION ALL SELECT 'top_express_products', count(*), sum(express_order_count) FROM {{top_express_products}}
    UNION ALL SELECT 'revenue_by_sub_category', count(*), sum(total_revenue) FROM {{revenue_by_sub_category}}
    UNION ALL SELECT 'warehouse_summary', count(*), sum(total_added) FROM {{warehouse_summary}}
    UNION ALL SELECT 'warehouse_stock', count(*), sum(current_stock) FROM {{warehouse_stock}}
)
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS total FROM totals
