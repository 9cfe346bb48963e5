-- uses: described_elements
SELECT type, poi_id, category, lat, lon, version, change_id AS last_change_id
FROM described_elements
WHERE source = 'map' OR op IN ('create', 'modify', 'delete')
QUALIFY row_number() OVER (PARTITION BY type, poi_id ORDER BY version DESC, change_id DESC NULLS FIRST) = 1
    AND is_candidate AND op IS DISTINCT FROM 'delete'
