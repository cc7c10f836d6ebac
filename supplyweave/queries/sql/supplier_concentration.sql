WITH shares AS (
    SELECT category, sub_category, supplier_id, risk_band, sum(total_revenue) AS revenue,
        sum(total_revenue) / sum(sum(total_revenue)) OVER (PARTITION BY category, sub_category) AS share
    FROM supplier_product_dependency
    WHERE total_revenue > 0
    GROUP BY category, sub_category, supplier_id, risk_band
)
SELECT category, sub_category, sum(revenue) AS total_revenue, count(DISTINCT supplier_id) AS supplier_count,
    first(supplier_id ORDER BY round(revenue, 2) DESC, supplier_id) AS top_supplier_id,
    first(share ORDER BY round(revenue, 2) DESC, supplier_id) AS top_supplier_share,
    sum(share * share) AS concentration_index,
    coalesce(sum(share) FILTER (risk_band = 'high'), 0) AS high_risk_share
FROM shares
GROUP BY ALL
