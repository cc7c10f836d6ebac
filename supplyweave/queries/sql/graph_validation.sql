WITH answers AS (
    SELECT 'risk_supplier_impact' AS question, count(*) AS found FROM risk_supplier_impact
    UNION ALL SELECT 'risk_urgent_replenishment', count(*) FROM risk_urgent_replenishment
    UNION ALL SELECT 'risk_delayed_shipments', count(*) FROM risk_delayed_shipments
    UNION ALL SELECT 'risk_end_to_end', count(*) FROM risk_end_to_end
), repeated AS (
    SELECT supplier_id FROM graph_nodes_supplier GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT product_id FROM graph_nodes_product GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT store_id FROM graph_nodes_store GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT warehouse_id FROM graph_nodes_warehouse GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT customer_id FROM graph_nodes_customer GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT shipment_id FROM graph_nodes_shipment GROUP BY ALL HAVING count(*) > 1
    UNION ALL SELECT risk_signal_id FROM graph_nodes_risk_signal GROUP BY ALL HAVING count(*) > 1
)
SELECT element_name AS check_name, element_count AS found_count,
    CASE WHEN element_count > 0 THEN 'PASS' WHEN regexp_matches(element_name, '^(FROM|TO)_') THEN 'WARN'
        ELSE 'FAIL' END AS status
FROM graph_load
UNION ALL SELECT 'duplicate_node_ids', count(*), IF(count(*) = 0, 'PASS', 'FAIL') FROM repeated
UNION ALL SELECT question, found, 'INFO' FROM answers
UNION ALL SELECT 'readiness', count(*), IF(count(*) > 0, 'PASS', 'FAIL') FROM answers WHERE found > 0
UNION ALL
SELECT check_name, count(node_id), 'INFO'
FROM unnest([
    'products_without_supplier', 'stores_without_warehouse', 'shipments_without_product', 'signals_without_entity'
]) AS checks (check_name)
LEFT JOIN graph_orphans USING (check_name)
GROUP BY check_name
