-- Every published shipment row with its verdict. Rounding works on a figure's printed digits, and a
-- half that follows an even digit is taken away first, so that it goes to the even side.
-- uses: shipment_versions, logged_runs
WITH longest AS (
    SELECT DISTINCT ON (shipment_id, batch_date) *
    FROM logged_runs
    ORDER BY shipment_id, batch_date, duration_minutes DESC, first_seq
)
SELECT shipment_versions.* EXCLUDE (temperature_log), peak_c,
       CASE WHEN has_range THEN coalesce(duration_minutes, 0) END AS run_minutes,
       run_minutes >= 30 AS is_breach,
       run_minutes::VARCHAR::DECIMAL(38, 20) AS minute_digits,
       (CASE WHEN is_breach THEN peak_c WHEN has_range THEN 0 END)::VARCHAR::DECIMAL(38, 20) AS peak_digits,
       round(minute_digits - if(minute_digits % 0.2 = 0.05, 0.05, 0), 1)::DOUBLE AS breach_duration_minutes,
       round(peak_digits - if(peak_digits % 0.02 = 0.005, 0.005, 0), 2)::DOUBLE AS max_excursion_c,
       CASE WHEN NOT is_breach THEN 'none' WHEN run_minutes >= 60 OR peak_c >= 5 THEN 'critical'
            WHEN run_minutes >= 45 OR peak_c >= 3 THEN 'high' WHEN is_breach THEN 'medium' END AS severity,
       CASE WHEN is_breach THEN run_start END AS breach_start,
       CASE WHEN is_breach THEN run_end END AS breach_end
FROM shipment_versions LEFT JOIN longest USING (shipment_id, batch_date)
