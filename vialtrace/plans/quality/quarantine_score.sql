-- uses: audited_records
WITH labels AS (
    SELECT 'sites' AS feed, site_id AS record_id, data_defect FROM site_labels
    UNION ALL SELECT 'shipments', shipment_id, data_defect FROM shipment_labels
    UNION ALL SELECT 'dosing_events', event_id, data_defect FROM dosing_labels
), cases AS (
    SELECT feed, record_id, data_defect, NOT bool_and(is_published) AS caught
    FROM audited_records JOIN labels USING (feed, record_id)
    GROUP BY ALL
)
SELECT feed, count(*) FILTER (caught AND data_defect) AS tp,
       count(*) FILTER (caught AND NOT data_defect) AS fp,
       count(*) FILTER (NOT caught AND data_defect) AS fn,
       count(*) FILTER (NOT caught AND NOT data_defect) AS tn,
       tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS "precision"
FROM unnest(['sites', 'shipments', 'dosing_events']) AS feeds(feed) LEFT JOIN cases USING (feed)
GROUP BY feed
