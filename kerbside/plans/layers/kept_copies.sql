-- The copy of each POI in bronze that counts.
-- uses: described_elements
SELECT * FROM described_elements
WHERE source = 'bronze' AND category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category, type, poi_id ORDER BY area_id, file_pos) = 1
