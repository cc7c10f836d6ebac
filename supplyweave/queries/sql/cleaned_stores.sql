-- Every landed store row, cleaned, with the columns that break a rule.
WITH cleaned AS (
    SELECT trim(store_id, ' ') AS store_id, trim(store_name, ' ') AS store_name,
        trim(country, ' ') AS country, trim(city, ' ') AS city, trim(region, ' ') AS region,
        lower(trim(store_type, ' ')) AS store_type, TRY_CAST(size_sq_m AS INTEGER) AS size_sq_m,
        trim(warehouse_id, ' ') AS warehouse_id,
        make_timestamp(epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ))) AS created_at,
        make_timestamp(epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ))) AS updated_at,
        store_master.updated_at AS landed_updated_at
    FROM store_master
)
SELECT *, concat_ws(',',
    IF(size_sq_m > 0, NULL, 'size_sq_m'),
    IF(store_id IS NOT NULL, NULL, 'store_id'),
    IF(store_name IS NOT NULL, NULL, 'store_name'),
    IF(warehouse_id IS NOT NULL, NULL, 'warehouse_id')
) AS failed_columns
FROM cleaned
