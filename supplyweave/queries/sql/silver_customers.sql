SELECT * EXCLUDE (landed_updated_at, failed_columns),
    coalesce(list_position(['bronze', 'silver', 'gold', 'platinum'], loyalty_tier), 0) AS loyalty_rank
FROM cleaned_customers
WHERE failed_columns = ''
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, customer_name DESC, country DESC, city DESC, customer_segment DESC, loyalty_tier DESC,
        signup_date DESC, created_at DESC
) = 1
