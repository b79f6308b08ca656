-- reads: extracted_shipments as shipments
-- uses: audited_shipments
SELECT batch_date, shipment_id, trial_id, origin_site, destination_site, carrier, ship_timestamp,
       expected_arrival, actual_arrival, len(temperature_log)::INTEGER AS reading_count,
       temperature_log[-1].timestamp AS last_reading_at, temperature_log[-1].temp_c AS last_temp_c,
       required_temp_range[1] AS range_first, required_temp_range[2] AS range_second, failure_reason
FROM audited_shipments
