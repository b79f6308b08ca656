-- The usable readings of every published shipment row, numbered in time order.
-- uses: shipment_versions
SELECT shipment_id, batch_date, is_current, min_c, max_c, log_position, entry.timestamp AS reading_at,
       entry.temp_c AS temp_c,
       (row_number() OVER (PARTITION BY shipment_id, batch_date ORDER BY entry.timestamp, log_position))
           ::INTEGER AS seq,
       CASE WHEN entry.temp_c < min_c THEN min_c - entry.temp_c
            WHEN entry.temp_c > max_c THEN entry.temp_c - max_c
            WHEN min_c IS NOT NULL THEN 0 END AS excursion_c
FROM (SELECT shipment_id, batch_date, is_current, min_c, max_c, unnest(temperature_log) AS entry,
             generate_subscripts(temperature_log, 1) AS log_position
      FROM shipment_versions)
WHERE entry.timestamp IS NOT NULL AND entry.temp_c IS NOT NULL
