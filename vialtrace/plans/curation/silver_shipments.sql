-- uses: shipment_versions
SELECT shipment_id, batch_date, trial_id, origin_site, destination_site, carrier, ship_timestamp,
       actual_arrival, delay_hours, min_c, max_c, len(temperature_log)::INTEGER AS reading_count, versions
FROM shipment_versions
WHERE is_current
