WITH sales AS (
    SELECT store_id, sum(total_revenue) AS total_revenue, sum(total_items_sold)::BIGINT AS total_quantity_sold,
        sum(order_count)::BIGINT AS order_count
    FROM store_sales_summary
    GROUP BY ALL
), buyers AS (
    SELECT store_id, count(DISTINCT customer_id) AS customer_count FROM silver_orders GROUP BY ALL
)
SELECT store_id, store_name, country AS store_country, city AS store_city, region AS store_region, store_type,
    store_size_band, total_revenue, total_quantity_sold, order_count, customer_count
FROM silver_stores
LEFT JOIN sales USING (store_id)
LEFT JOIN buyers USING (store_id)
