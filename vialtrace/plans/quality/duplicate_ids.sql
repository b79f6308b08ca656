SELECT *, variants > 1 AS is_conflict
FROM (
    SELECT 'sites' AS feed, batch_date, site_id AS record_id, count(*) AS row_count,
           count(DISTINCT sites) AS variants
    FROM sites GROUP BY ALL
    UNION ALL
    SELECT 'shipments', batch_date, shipment_id, count(*), count(DISTINCT shipments)
    FROM shipments GROUP BY ALL
    UNION ALL
    SELECT 'dosing_events', batch_date, event_id, count(*), count(DISTINCT dosing_events)
    FROM dosing_events GROUP BY ALL
)
WHERE record_id IS NOT NULL AND row_count > 1
