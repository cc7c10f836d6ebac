-- Every landed supplier row, cleaned, with the columns that break a rule.
WITH cleaned AS (
    SELECT trim(supplier_id, ' ') AS supplier_id, trim(supplier_name, ' ') AS supplier_name,
        trim(country, ' ') AS country, trim(region, ' ') AS region, lower(trim(supplier_type, ' ')) AS supplier_type,
        TRY_CAST(lead_time_days AS INTEGER) AS lead_time_days,
        nullif(reliability_score, 'NaN') AS reliability_score, nullif(quality_score, 'NaN') AS quality_score,
        contract_start_date, contract_end_date, preferred_supplier_flag,
        make_timestamp(epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ))) AS created_at,
        make_timestamp(epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ))) AS updated_at,
        supplier_master.updated_at AS landed_updated_at
    FROM supplier_master
)
SELECT *, concat_ws(',',
    IF(lead_time_days >= 0, NULL, 'lead_time_days'),
    IF(quality_score BETWEEN 0 AND 1, NULL, 'quality_score'),
    IF(reliability_score BETWEEN 0 AND 1, NULL, 'reliability_score'),
    IF(supplier_id IS NOT NULL, NULL, 'supplier_id'),
    IF(supplier_name IS NOT NULL, NULL, 'supplier_name')
) AS failed_columns
FROM cleaned
