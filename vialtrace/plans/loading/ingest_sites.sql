-- reads: extracted_sites as sites
-- uses: publish_sites
SELECT * FROM publish_sites
