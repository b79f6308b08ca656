WITH records AS (
    SELECT 'sites' AS feed, batch_date, to_json(sites) AS record FROM sites
    UNION ALL SELECT 'shipments', batch_date, to_json(shipments) FROM shipments
    UNION ALL SELECT 'dosing_events', batch_date, to_json(dosing_events) FROM dosing_events
), cells AS (
    SELECT feed, batch_date, unnest(map_entries(record::MAP(VARCHAR, JSON)), recursive := true) FROM records
)
SELECT feed, batch_date, key AS column_name, count(*) AS row_count,
       count(*) - count(value ->> '$') AS null_count,
       CASE WHEN key NOT IN ('temperature_log', 'required_temp_range')
            THEN count(DISTINCT value ->> '$') END AS distinct_count,
       max(CASE WHEN (value ->> '$') IS NULL THEN NULL
                WHEN json_type(value) = 'ARRAY' THEN json_array_length(value)
                WHEN regexp_matches(key, '_id$|_site$|^country$|^carrier$') THEN length(value ->> '$')
           END)::INTEGER AS max_length
FROM cells
WHERE key <> 'batch_date'
GROUP BY feed, batch_date, key
