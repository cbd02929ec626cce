SELECT 'executive_summary' AS table_name, count(*) AS row_count, NULL::BIGINT AS orders FROM executive_summary
UNION ALL SELECT 'controls_impact', count(*), NULL FROM controls_impact
UNION ALL SELECT 'experiment_plan', count(*), NULL FROM pilot_sample_sizes
UNION ALL SELECT 'kpi_weekly', count(*), coalesce(sum(orders), 0)::BIGINT FROM kpi_weekly
UNION ALL SELECT 'queue_summary', count(*), coalesce(sum(orders), 0)::BIGINT FROM queue_summary
UNION ALL SELECT 'patterns', count(*), coalesce(sum(orders), 0)::BIGINT FROM patterns_summary
UNION ALL SELECT 'investigation_queue', count(*), count(*) FROM review_shortlist
UNION ALL SELECT 'sample_fact', count(*), count(*) FROM earliest_orders
UNION ALL
SELECT table_name, count(rank), coalesce(sum(orders), 0)::BIGINT
FROM (VALUES ('coupon', 'top_coupons'), ('payment_method', 'by_payment_method'), ('device', 'by_device'),
             ('channel', 'by_channel')) sheets(driver, table_name)
LEFT JOIN risk_drivers USING (driver)
GROUP BY table_name
