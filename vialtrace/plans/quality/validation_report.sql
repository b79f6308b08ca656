-- uses: site_rule_checks, shipment_rule_checks, dose_rule_checks
SELECT feed, batch_date, rule_no::INTEGER AS rule_no, rule.label AS expectation, count(*) AS total_rows,
       count(*) FILTER (rule.failed) AS failed_rows, failed_rows = 0 AS success
FROM (
    SELECT feed, batch_date, unnest(checks) AS rule, generate_subscripts(checks, 1) AS rule_no
    FROM (SELECT 'sites' AS feed, batch_date, checks FROM site_rule_checks
          UNION ALL SELECT 'shipments', batch_date, checks FROM shipment_rule_checks
          UNION ALL SELECT 'dosing_events', batch_date, checks FROM dose_rule_checks)
)
GROUP BY feed, batch_date, rule_no, rule.label
