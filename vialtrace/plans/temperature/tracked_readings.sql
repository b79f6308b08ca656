-- Each tracker message once, if it has a time, a plausible temperature and a current shipment.
-- uses: silver_shipments
SELECT DISTINCT tracker_readings.*,
       CASE WHEN temp_c < min_c THEN min_c - temp_c WHEN temp_c > max_c THEN temp_c - max_c
            WHEN min_c IS NOT NULL THEN 0 END AS excursion_c
FROM tracker_readings JOIN silver_shipments USING (shipment_id)
WHERE measured_at IS NOT NULL AND NOT isnan(temp_c) AND abs(temp_c) <= 50
