SELECT row_number() OVER (ORDER BY edge.total_revenue DESC NULLS FIRST, product_id)::INTEGER AS rank_no,
    edge.supplier_id, supplier_name, risk_band AS supplier_risk_band, product_id, product_name,
    category AS product_category, dependency_risk_band, edge.total_revenue, edge.primary_risk_reason
FROM graph_edges_supplies AS edge
JOIN graph_nodes_supplier USING (supplier_id)
JOIN graph_nodes_product USING (product_id)
WHERE risk_band = 'high' OR dependency_risk_band IN ('high', 'critical')
QUALIFY rank_no <= 20
