-- uses: shipment_versions, dose_verdicts
SELECT feed, date_trunc('month', event_day)::DATE AS event_month, count(*) AS records,
       count(*) FILTER (batch_date - event_day > 31) AS late_records,
       median(batch_date - event_day) AS median_lag_days, max(batch_date - event_day)::INTEGER AS max_lag_days
FROM (
    SELECT 'shipments' AS feed, batch_date, make_timestamp(epoch_us(actual_arrival))::DATE AS event_day
    FROM shipment_versions
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY shipment_id)
    UNION ALL
    SELECT 'dosing_events', batch_date, actual_date
    FROM dose_verdicts
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY event_id)
)
GROUP BY ALL
