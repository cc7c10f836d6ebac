-- Every landed customer row, cleaned, with the columns that break a rule.
WITH cleaned AS (
    SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
        trim(country, ' ') AS country, trim(city, ' ') AS city,
        lower(trim(customer_segment, ' ')) AS customer_segment, lower(trim(loyalty_tier, ' ')) AS loyalty_tier,
        signup_date,
        make_timestamp(epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ))) AS created_at,
        make_timestamp(epoch_us(TRY_CAST(updated_at AS TIMESTAMPTZ))) AS updated_at,
        customer_master.updated_at AS landed_updated_at
    FROM customer_master
)
SELECT *, concat_ws(',',
    IF(customer_id IS NOT NULL, NULL, 'customer_id'),
    IF(customer_name IS NOT NULL, NULL, 'customer_name'),
    IF(signup_date IS NOT NULL, NULL, 'signup_date')
) AS failed_columns
FROM cleaned
