SELECT batch_date, shipment_id, carrier, log_position::INTEGER AS log_position, entry.timestamp AS reading_at,
       CASE WHEN isnan(entry.temp_c) THEN 'not_a_number' WHEN entry.temp_c = -999 THEN 'sentinel'
            WHEN entry.temp_c < -50 THEN 'too_low' ELSE 'too_high' END AS kind,
       CASE WHEN NOT isnan(entry.temp_c) THEN entry.temp_c END AS temp_c
FROM (SELECT batch_date, shipment_id, carrier, unnest(temperature_log) AS entry,
             generate_subscripts(temperature_log, 1) AS log_position
      FROM shipments)
WHERE isnan(entry.temp_c) OR abs(entry.temp_c) > 50
