-- Every published shipment row, whole, with what silver derives from it.
-- uses: audited_shipments
SELECT *, (epoch_us(actual_arrival) - epoch_us(expected_arrival)) / 3600000000 AS delay_hours,
       len(required_temp_range) = 2 AND isfinite(required_temp_range[1]) AND isfinite(required_temp_range[2])
           AS has_range,
       CASE WHEN has_range THEN required_temp_range[1] END AS min_c,
       CASE WHEN has_range THEN required_temp_range[2] END AS max_c,
       count(*) OVER (PARTITION BY shipment_id) AS versions,
       batch_date = max(batch_date) OVER (PARTITION BY shipment_id) AS is_current
FROM audited_shipments
WHERE failure_reason IS NULL
