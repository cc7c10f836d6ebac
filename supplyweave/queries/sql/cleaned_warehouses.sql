-- Every landed warehouse row, cleaned, with the columns that break a rule.
WITH cleaned AS (
    SELECT trim(warehouse_id, ' ') AS warehouse_id, trim(warehouse_name, ' ') AS warehouse_name,
        trim(country, ' ') AS country, trim(city, ' ') AS city, trim(region, ' ') AS region,
        TRY_CAST(capacity_units AS INTEGER) AS capacity_units,
        nullif(current_utilization_pct, 'NaN') AS current_utilization_pct,
        make_timestamp(epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ))) AS created_at,
        make_timestamp(epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ))) AS updated_at,
        warehouse_master.updated_at AS landed_updated_at
    FROM warehouse_master
)
SELECT *, concat_ws(',',
    IF(capacity_units > 0, NULL, 'capacity_units'),
    IF(current_utilization_pct BETWEEN 0 AND 1, NULL, 'current_utilization_pct'),
    IF(warehouse_id IS NOT NULL, NULL, 'warehouse_id'),
    IF(warehouse_name IS NOT NULL, NULL, 'warehouse_name')
) AS failed_columns
FROM cleaned
