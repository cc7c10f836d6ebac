WITH bought AS (
    SELECT customer_id, count(*) AS line_count FROM silver_order_items WHERE customer_id IS NOT NULL GROUP BY ALL
), buyers AS (
    SELECT customer_id, line_count, count(return_id) AS return_count, coalesce(sum(refund_amount), 0) AS claimed_amount
    FROM bought
    LEFT JOIN (SELECT DISTINCT * FROM product_returns) USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, line_count, return_count,
    line_count * (sum(return_count) OVER () / sum(line_count) OVER ()) AS expected_returns,
    (return_count - expected_returns) / sqrt(expected_returns) AS anomaly_score,
    claimed_amount
FROM buyers
QUALIFY return_count >= 3 AND anomaly_score >= 3
