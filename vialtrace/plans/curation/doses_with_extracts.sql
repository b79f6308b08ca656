-- uses: extracted_doses
SELECT * FROM dosing_events UNION ALL BY NAME SELECT * FROM extracted_doses
