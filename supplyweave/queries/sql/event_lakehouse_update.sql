SELECT table_name, 'bronze' AS layer, count(*) AS row_count FROM bronze_events GROUP BY table_name
UNION ALL SELECT 'silver_orders', 'silver', count(*) FROM silver_orders
UNION ALL SELECT 'silver_order_items', 'silver', count(*) FROM silver_order_items
UNION ALL SELECT 'silver_inventory_movements', 'silver', count(*) FROM silver_inventory_movements
UNION ALL SELECT 'silver_shipments', 'silver', count(*) FROM silver_shipments
UNION ALL SELECT 'silver_supplier_performance', 'silver', count(*) FROM silver_supplier_performance
UNION ALL SELECT 'product_demand_summary', 'gold', count(*) FROM product_demand_summary
UNION ALL SELECT 'store_sales_summary', 'gold', count(*) FROM store_sales_summary
UNION ALL SELECT 'customer_order_summary', 'gold', count(*) FROM customer_order_summary
UNION ALL SELECT 'inventory_position', 'gold', count(*) FROM inventory_position
UNION ALL SELECT 'stockout_risk', 'gold', count(*) FROM stockout_risk
UNION ALL SELECT 'supplier_risk_score', 'gold', count(*) FROM supplier_risk_score
UNION ALL SELECT 'supplier_product_dependency', 'gold', count(*) FROM supplier_product_dependency
UNION ALL SELECT 'shipment_delay_impact', 'gold', count(*) FROM shipment_delay_impact
UNION ALL SELECT 'store_replenishment', 'gold', count(*) FROM store_replenishment
UNION ALL SELECT 'entity_health', 'gold', count(*) FROM entity_health
