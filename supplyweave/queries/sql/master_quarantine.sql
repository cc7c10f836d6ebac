SELECT dataset_name, record_id, landed_updated_at AS updated_at, failed_columns
FROM landed_master_rows
WHERE failed_columns != ''
