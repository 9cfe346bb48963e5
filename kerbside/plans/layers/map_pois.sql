-- The candidates of the map extract that have a category and a position.
-- uses: described_elements
SELECT * FROM described_elements
WHERE source = 'map' AND is_candidate AND category IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
