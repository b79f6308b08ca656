-- uses: timely_messages
WITH notices AS (
    SELECT *, required_temp_range[1] AS min_c, required_temp_range[2] AS max_c,
           dense_rank() OVER (PARTITION BY shipment_id ORDER BY received_at, notice_id) AS notice_no
    FROM (SELECT DISTINCT * FROM dispatch_notices)
    WHERE shipment_id IS NOT NULL AND len(required_temp_range) = 2 AND isfinite(min_c) AND isfinite(max_c)
), judged AS (
    SELECT shipment_id, reading_id, measured_at, temp_c, temp_c < min_c OR temp_c > max_c AS is_out
    FROM timely_messages JOIN notices USING (shipment_id)
    WHERE NOT isnan(temp_c) AND abs(temp_c) <= 50 AND (notices.received_at <= measured_at OR notice_no = 1)
    QUALIFY notice_no = max(notice_no) OVER (PARTITION BY reading_id)
), numbered AS (
    SELECT *, row_number() OVER in_order AS reading_no, count(*) FILTER (NOT is_out) OVER in_order AS island
    FROM judged
    WINDOW in_order AS (PARTITION BY shipment_id ORDER BY measured_at, reading_id)
), tracked AS (
    SELECT shipment_id, count(*) AS readings, max(measured_at) AS last_measured_at,
           arg_max(temp_c, reading_no) AS last_temp_c, arg_max(is_out, reading_no) AS ends_out,
           min(measured_at) FILTER (is_out AND epoch_us(measured_at) - epoch_us(run_start) >= 1800000000) AS alert_at
    FROM (SELECT *, min(measured_at) OVER (PARTITION BY shipment_id, island, is_out) AS run_start FROM numbered)
    GROUP BY shipment_id
)
SELECT shipment_id, destination_site, expected_arrival, coalesce(tracked.readings, 0) AS readings, last_measured_at,
       last_temp_c, alert_at,
       CASE WHEN alert_at IS NOT NULL THEN 'breached' WHEN ends_out THEN 'out_of_range'
            WHEN NOT ends_out THEN 'in_range' ELSE 'no_readings' END AS state
FROM notices LEFT JOIN tracked USING (shipment_id)
QUALIFY notice_no = max(notice_no) OVER (PARTITION BY shipment_id)
