-- Every landed product row, cleaned, with the columns that break a rule.
WITH cleaned AS (
    SELECT trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
        trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category, trim(brand, ' ') AS brand,
        nullif(unit_price, 'NaN') AS unit_price, nullif(unit_cost, 'NaN') AS unit_cost,
        trim(supplier_id, ' ') AS supplier_id,
        nullif(weight_kg, 'NaN') AS weight_kg, nullif(volume_m3, 'NaN') AS volume_m3, active_flag,
        make_timestamp(epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ))) AS created_at,
        make_timestamp(epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ))) AS updated_at,
        product_master.updated_at AS landed_updated_at
    FROM product_master
)
SELECT *, concat_ws(',',
    IF(product_id IS NOT NULL, NULL, 'product_id'),
    IF(product_name IS NOT NULL, NULL, 'product_name'),
    IF(supplier_id IS NOT NULL, NULL, 'supplier_id'),
    IF(unit_cost >= 0, NULL, 'unit_cost'),
    IF(unit_price >= 0, NULL, 'unit_price')
) AS failed_columns
FROM cleaned
