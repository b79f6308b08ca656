-- uses: silver_sites, silver_shipments, silver_dosing_events
SELECT records.*,
       CASE WHEN records.site_id IS NULL THEN 'no_site_id' WHEN known.site_id IS NULL THEN 'unknown_site'
            ELSE 'trial_mismatch' END AS problem,
       known.trial_id AS site_trial_id
FROM (SELECT 'shipments' AS feed, shipment_id AS record_id, trial_id, destination_site AS site_id
      FROM silver_shipments
      UNION ALL SELECT 'dosing_events', event_id, trial_id, site_id FROM silver_dosing_events) AS records
LEFT JOIN silver_sites AS known ON known.site_id = records.site_id
WHERE known.site_id IS NULL OR known.trial_id <> records.trial_id
