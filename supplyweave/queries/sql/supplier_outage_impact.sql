WITH assortment AS (
    SELECT supplier_id, count(*) AS products FROM graph_edges_supplies GROUP BY ALL
), places AS (
    SELECT supplier_id,
        count(DISTINCT location_id) FILTER (location_type = 'warehouse') AS warehouses,
        count(DISTINCT location_id) FILTER (location_type = 'store') AS stores,
        count(DISTINCT location_id) FILTER (location_type = 'store' AND inventory_status = 'critical') AS critical
    FROM graph_edges_supplies
    JOIN graph_edges_stocks USING (product_id)
    GROUP BY ALL
), sales AS (
    SELECT supplier_id, count(DISTINCT customer_id) AS customers, sum(line_total) AS revenue
    FROM graph_edges_supplies
    JOIN silver_order_items USING (product_id)
    GROUP BY ALL
)
SELECT supplier_id, risk_band, coalesce(products, 0) AS product_count, coalesce(warehouses, 0) AS warehouse_count,
    coalesce(stores, 0) AS store_count, coalesce(critical, 0) AS critical_store_count,
    coalesce(customers, 0) AS customer_count, coalesce(revenue, 0) AS revenue_at_risk
FROM graph_nodes_supplier
LEFT JOIN assortment USING (supplier_id)
LEFT JOIN places USING (supplier_id)
LEFT JOIN sales USING (supplier_id)
