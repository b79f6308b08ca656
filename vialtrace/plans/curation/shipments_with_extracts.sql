-- uses: extracted_shipments
SELECT * FROM shipments UNION ALL BY NAME SELECT * FROM extracted_shipments
