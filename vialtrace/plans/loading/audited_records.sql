-- Every row of the three feeds, and whether it is published.
-- uses: publish_sites, audited_shipments, publish_dosing_events
SELECT 'sites' AS feed, batch_date, site_id AS record_id, failure_reason IS NULL AS is_published
FROM publish_sites
UNION ALL SELECT 'shipments', batch_date, shipment_id, failure_reason IS NULL FROM audited_shipments
UNION ALL SELECT 'dosing_events', batch_date, event_id, failure_reason IS NULL FROM publish_dosing_events
