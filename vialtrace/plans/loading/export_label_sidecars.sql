SELECT 'sites' AS feed, site_id AS record_id, unnest(['at_risk', 'data_defect']) AS flag_name,
       unnest([at_risk, data_defect]) AS flag_value
FROM site_labels
UNION ALL
SELECT 'shipments', shipment_id, unnest(['cold_chain_breach', 'data_defect']),
       unnest([cold_chain_breach, data_defect])
FROM shipment_labels
UNION ALL
SELECT 'dosing_events', event_id, unnest(['deviation', 'data_defect']), unnest([deviation, data_defect])
FROM dosing_labels
