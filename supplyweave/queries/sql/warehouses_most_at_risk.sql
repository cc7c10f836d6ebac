WITH counted AS (
    SELECT warehouse_id, warehouse_name, count(store_id) AS served_store_count,
        count(*) FILTER (risk_band = 'high') AS at_risk_store_count
    FROM graph_nodes_warehouse
    LEFT JOIN graph_edges_serves USING (warehouse_id)
    LEFT JOIN store_health ON entity_id = store_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY at_risk_store_count DESC, warehouse_id)::INTEGER AS rank_no, * FROM counted
