-- uses: described_elements
SELECT type, poi_id, category, lat, lon FROM described_elements WHERE source = 'map' AND is_candidate
