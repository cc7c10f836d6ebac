SELECT dataset_name,
    count(*) AS landed_count,
    count(*) FILTER (failed_columns != '') AS rejected_count,
    count(*) FILTER (failed_columns = '') - count(DISTINCT record_id) FILTER (failed_columns = '') AS superseded_count,
    count(DISTINCT record_id) FILTER (failed_columns = '') AS silver_count
FROM landed_master_rows
GROUP BY dataset_name
