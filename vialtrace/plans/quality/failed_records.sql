-- uses: site_rule_checks, shipment_rule_checks, dose_rule_checks
SELECT feed, batch_date, record_id, count(*) AS row_count, rule.label AS expectation,
       count(*) FILTER (rule.failed) AS failed_rows
FROM (SELECT 'sites' AS feed, batch_date, site_id AS record_id, unnest(checks) AS rule FROM site_rule_checks
      UNION ALL SELECT 'shipments', batch_date, shipment_id, unnest(checks) FROM shipment_rule_checks
      UNION ALL SELECT 'dosing_events', batch_date, event_id, unnest(checks) FROM dose_rule_checks)
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING failed_rows > 0
