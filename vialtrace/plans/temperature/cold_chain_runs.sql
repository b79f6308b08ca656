-- uses: logged_runs
SELECT shipment_id, (row_number() OVER (PARTITION BY shipment_id ORDER BY first_seq))::INTEGER AS run_no,
       run_start, run_end, duration_minutes, readings, peak_c AS max_excursion_c,
       duration_minutes >= 30 AS is_sustained
FROM logged_runs
WHERE is_current
