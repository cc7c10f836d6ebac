SELECT dataset_name, dataset_name || '_raw' AS bronze_table, 'synthetic_master_data' AS source_system,
    count(*) AS record_count, count(*) AS lineage_count
FROM landed_master_rows
GROUP BY dataset_name
