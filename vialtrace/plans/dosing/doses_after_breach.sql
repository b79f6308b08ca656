-- uses: shipment_verdicts, silver_dosing_events
SELECT event_id, patient_id, dose.trial_id, site_id, actual_date, shipment_id, severity,
       (actual_date - arrival_date)::INTEGER AS days_since_arrival
FROM silver_dosing_events AS dose
JOIN (SELECT *, make_timestamp(epoch_us(actual_arrival))::DATE AS arrival_date
      FROM shipment_verdicts WHERE is_current) AS delivery
    ON delivery.trial_id = dose.trial_id AND destination_site = site_id AND arrival_date <= actual_date
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY actual_arrival DESC, shipment_id DESC) = 1
    AND is_breach
