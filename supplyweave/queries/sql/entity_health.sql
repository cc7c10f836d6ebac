SELECT * FROM product_health
UNION ALL BY NAME SELECT * FROM supplier_health
UNION ALL BY NAME SELECT * FROM store_health
UNION ALL BY NAME SELECT * FROM warehouse_health
