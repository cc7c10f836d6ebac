SELECT * EXCLUDE (landed_updated_at, failed_columns),
    unit_price - unit_cost AS gross_margin,
    IF(unit_price = 0, 0, gross_margin / unit_price) AS gross_margin_pct
FROM cleaned_products
WHERE failed_columns = ''
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY updated_at DESC, product_name DESC, category DESC, sub_category DESC, brand DESC, unit_price DESC,
        unit_cost DESC, supplier_id DESC, weight_kg DESC, volume_m3 DESC, active_flag DESC, created_at DESC
) = 1
