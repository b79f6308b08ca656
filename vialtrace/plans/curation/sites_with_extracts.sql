-- uses: extracted_sites
SELECT * FROM sites UNION ALL BY NAME SELECT * FROM extracted_sites
