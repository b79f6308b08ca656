-- uses: publish_sites, audited_shipments, publish_dosing_events
WITH records AS (
    SELECT 'sites' AS feed, batch_date, site_id AS record_id, failure_reason IS NULL AS is_published,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_date))))::VARCHAR AS content
    FROM publish_sites
    UNION ALL
    SELECT 'shipments', batch_date, shipment_id, failure_reason IS NULL,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_date))))::VARCHAR
    FROM audited_shipments
    UNION ALL
    SELECT 'dosing_events', batch_date, event_id, failure_reason IS NULL,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_date))))::VARCHAR
    FROM publish_dosing_events
)
SELECT feed, batch_date, count(*) FILTER (is_published AND previous IS NULL) AS new_rows,
       count(*) FILTER (is_published AND previous <> content) AS changed_rows,
       count(*) FILTER (is_published AND previous = content) AS unchanged_rows
FROM (SELECT *, lag(content) OVER (PARTITION BY feed, record_id, is_published ORDER BY batch_date) AS previous
      FROM records)
GROUP BY feed, batch_date
