SELECT * EXCLUDE (landed_updated_at, failed_columns),
    CASE WHEN size_sq_m >= 10000 THEN 'large' WHEN size_sq_m >= 3000 THEN 'medium' ELSE 'small' END AS store_size_band
FROM cleaned_stores
WHERE failed_columns = ''
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY updated_at DESC, store_name DESC, country DESC, city DESC, region DESC, store_type DESC, size_sq_m DESC,
        warehouse_id DESC, created_at DESC
) = 1
