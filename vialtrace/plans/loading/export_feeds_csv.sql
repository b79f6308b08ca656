SELECT batch_date, nullif(shipment_id, '') AS shipment_id, nullif(trial_id, '') AS trial_id,
       nullif(origin_site, '') AS origin_site, nullif(destination_site, '') AS destination_site,
       nullif(carrier, '') AS carrier, ship_timestamp, expected_arrival, actual_arrival,
       len(temperature_log)::INTEGER AS reading_count,
       len([entry FOR entry IN temperature_log IF entry.temp_c IS NULL])::INTEGER AS missing_temps,
       temperature_log[-1].timestamp AS last_reading_at, temperature_log[-1].temp_c AS last_temp_c,
       required_temp_range[1] AS range_first, required_temp_range[2] AS range_second
FROM shipments
