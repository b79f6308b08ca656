SELECT feed, column_name, bad_value, count(*) AS row_count, count(DISTINCT record_id) AS id_count,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM (
    SELECT 'shipments' AS feed, 'carrier' AS column_name, carrier AS bad_value, shipment_id AS record_id,
           batch_date
    FROM shipments
    WHERE carrier NOT IN
        ('Aerolume', 'Brisko Freight', 'Coldwyn', 'Dovrane Express', 'Elkmoor', 'Fjellpost Medical')
    UNION ALL
    SELECT 'sites', 'enrollment_actual', enrollment_actual::VARCHAR, site_id, batch_date
    FROM sites
    WHERE enrollment_actual < 0
    UNION ALL
    SELECT 'sites', 'enrollment_target', enrollment_target::VARCHAR, site_id, batch_date
    FROM sites
    WHERE enrollment_target < 1
)
GROUP BY ALL
