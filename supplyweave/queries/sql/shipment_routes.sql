-- Each shipment node with the targets of its edges, null where it lacks the edge.
WITH targets AS (
    SELECT shipment_id,
        max(target_id) FILTER (edge_type = 'MOVES') AS moves,
        max(target_id) FILTER (edge_type = 'FROM_SUPPLIER') AS from_supplier,
        max(target_id) FILTER (edge_type = 'TO_STORE') AS to_store,
        max(target_id) FILTER (edge_type = 'TO_WAREHOUSE') AS to_warehouse
    FROM graph_edges_shipments
    GROUP BY ALL
)
SELECT * EXCLUDE (product_id) FROM graph_nodes_shipment LEFT JOIN targets USING (shipment_id)
