-- reads: extracted_doses as dosing_events
-- uses: publish_dosing_events
SELECT * FROM publish_dosing_events
