SELECT customer_id, record.customer_name, record.country, record.city, record.customer_segment, record.loyalty_tier,
    order_count, total_spend, customer_value_band
FROM silver_customers AS record
LEFT JOIN customer_order_summary USING (customer_id)
