SELECT supplier_id, product_id, dependency_risk_band, total_units_sold, total_revenue, primary_risk_reason
FROM supplier_product_dependency
SEMI JOIN silver_suppliers USING (supplier_id)
