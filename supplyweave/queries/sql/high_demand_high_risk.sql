SELECT product_id, product_name, total_quantity_sold, goods.total_revenue,
    edge.supplier_id, supplier_name, computed_supplier_risk_score, vendor.primary_risk_reason
FROM graph_edges_supplies AS edge
JOIN graph_nodes_supplier AS vendor USING (supplier_id)
JOIN graph_nodes_product AS goods USING (product_id)
WHERE demand_band = 'high' AND risk_band = 'high'
