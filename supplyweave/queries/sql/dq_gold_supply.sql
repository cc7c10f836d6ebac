WITH counted AS (
    SELECT 'inventory_position' AS table_name, count(*) AS total, MAP {
        'not_null product_id': total - count(product_id),
        'not_null location_type': total - count(location_type),
        'not_null location_id': total - count(location_id),
        'unique_key product_id_location_type_location_id': count(*) FILTER (nth = 2),
        'allowed_values location_type': total - count(*) FILTER (location_type IN ('warehouse', 'store')),
        'allowed_values inventory_status':
            total - count(*) FILTER (inventory_status IN ('critical', 'reorder', 'healthy')),
        'non_negative stock_on_hand_after': count(*) FILTER (stock_on_hand_after < 0),
        'non_negative reserved_stock_after': count(*) FILTER (reserved_stock_after < 0),
        'non_negative available_stock': count(*) FILTER (available_stock < 0)
    } AS failures
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, location_type, location_id) nth FROM inventory_position)
    UNION ALL
    SELECT 'stockout_risk', count(*) AS total, MAP {
        'not_null product_id': total - count(product_id),
        'not_null location_type': total - count(location_type),
        'not_null location_id': total - count(location_id),
        'unique_key product_id_location_type_location_id': count(*) FILTER (nth = 2),
        'allowed_values stockout_risk_band': total - count(*) FILTER (stockout_risk_band IN ('high', 'medium', 'low')),
        'allowed_values recommended_action':
            total - count(*) FILTER (recommended_action IN ('urgent_replenishment', 'plan_replenishment', 'monitor')),
        'non_negative replenishment_gap': count(*) FILTER (replenishment_gap < 0)
    }
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id, location_type, location_id) nth FROM stockout_risk)
    UNION ALL
    SELECT 'supplier_risk_score', count(*) AS total, MAP {
        'not_null supplier_id': total - count(supplier_id),
        'unique_key supplier_id': total - count(DISTINCT supplier_id),
        'numeric_range computed_supplier_risk_score':
            total - count(*) FILTER (computed_supplier_risk_score BETWEEN 0 AND 1),
        'allowed_values risk_band': total - count(*) FILTER (risk_band IN ('high', 'medium', 'low')),
        'non_negative total_fulfilled_quantity': count(*) FILTER (total_fulfilled_quantity < 0),
        'non_negative total_rejected_quantity': count(*) FILTER (total_rejected_quantity < 0)
    }
    FROM supplier_risk_score
    UNION ALL
    SELECT 'supplier_product_dependency', count(*) AS total, MAP {
        'not_null product_id': total - count(product_id),
        'not_null supplier_id': total - count(supplier_id),
        'unique_key product_id': total - count(DISTINCT product_id),
        'allowed_values dependency_risk_band':
            total - count(*) FILTER (dependency_risk_band IN ('critical', 'high', 'medium', 'low')),
        'non_negative total_units_sold': count(*) FILTER (total_units_sold < 0),
        'non_negative total_revenue': count(*) FILTER (total_revenue < 0)
    }
    FROM supplier_product_dependency
    UNION ALL
    SELECT 'shipment_delay_impact', count(*) AS total, MAP {
        'not_null shipment_id': total - count(shipment_id),
        'not_null product_id': total - count(product_id),
        'unique_key shipment_id': count(*) FILTER (nth = 2),
        'allowed_values delay_severity':
            total - count(*) FILTER (delay_severity IN ('severe', 'moderate', 'minor', 'none')),
        'allowed_values impact_band':
            total - count(*) FILTER (impact_band IN ('critical', 'high', 'medium', 'low', 'none')),
        'non_negative delay_days': count(*) FILTER (delay_days < 0),
        'non_negative estimated_shipment_retail_value': count(*) FILTER (estimated_shipment_retail_value < 0),
        'non_negative estimated_shipment_cost_value': count(*) FILTER (estimated_shipment_cost_value < 0)
    }
    FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id) nth FROM shipment_delay_impact)
), outcomes AS (
    SELECT table_name, unnest(map_keys(failures)) AS rule, unnest(map_values(failures)) AS failed, total FROM counted
    UNION ALL SELECT table_name, 'table_exists', 0, 1 FROM counted
    UNION ALL SELECT table_name, 'row_count', IF(total = 0, 1, 0), total FROM counted
)
SELECT table_name, split_part(rule, ' ', 1) AS rule_type, split_part(rule, ' ', 2) AS column_name,
    'critical' AS severity, IF(failed = 0, 'PASS', 'FAIL') AS status, failed AS failed_count, total AS total_count
FROM outcomes
