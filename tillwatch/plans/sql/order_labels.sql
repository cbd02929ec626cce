-- Each order's latest decisive verdict: 1 for fraud, 0 for legit.
SELECT order_id, (lower(strip(verdict)) = 'fraud')::INT AS label
FROM case_reviews
WHERE lower(strip(verdict)) IN ('fraud', 'legit')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reviewed_ts DESC, review_id DESC) = 1
