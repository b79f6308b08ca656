-- uses: audited_shipments
SELECT batch_date, shipment_id, trial_id, destination_site, carrier, ship_timestamp, actual_arrival,
       len(temperature_log)::INTEGER AS reading_count, failure_reason
FROM audited_shipments
