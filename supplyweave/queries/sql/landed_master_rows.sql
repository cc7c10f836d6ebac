-- The verdict on every landed row of the five masters.
SELECT 'suppliers' AS dataset_name, supplier_id AS record_id, landed_updated_at, failed_columns FROM cleaned_suppliers
UNION ALL SELECT 'products', product_id, landed_updated_at, failed_columns FROM cleaned_products
UNION ALL SELECT 'warehouses', warehouse_id, landed_updated_at, failed_columns FROM cleaned_warehouses
UNION ALL SELECT 'stores', store_id, landed_updated_at, failed_columns FROM cleaned_stores
UNION ALL SELECT 'customers', customer_id, landed_updated_at, failed_columns FROM cleaned_customers
