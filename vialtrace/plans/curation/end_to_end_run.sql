-- reads: sites_with_extracts as sites, shipments_with_extracts as shipments
-- reads: doses_with_extracts as dosing_events
-- uses: shipment_verdicts, dose_verdicts, site_verdicts
SELECT 'cold_chain' AS detector, shipment_id AS record_id, trial_id, batch_date, severity AS verdict,
       breach_duration_minutes AS magnitude
FROM shipment_verdicts
WHERE is_current AND is_breach
UNION ALL
SELECT 'dosing_deviation', event_id, trial_id, batch_date, severity, delta_days
FROM dose_verdicts
WHERE is_current AND is_deviation
UNION ALL
SELECT 'enrollment_risk', site_id, trial_id, batch_date, status, risk_score
FROM site_verdicts
WHERE is_current AND as_of = DATE '2026-01-31' AND status IN ('AT_RISK', 'MISSED')
