-- uses: described_elements
WITH sightings AS (
    SELECT type, poi_id, version, uid, lat, lon FROM described_elements
    WHERE source = 'edit'
    QUALIFY row_number() OVER (PARTITION BY type, poi_id, version ORDER BY change_id DESC) = 1
        AND op IN ('create', 'modify') AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT b.type, b.poi_id, b.version, a.version AS previous_version, b.uid, METRES(a, b) AS moved_m
FROM sightings b ASOF JOIN sightings a ON a.type = b.type AND a.poi_id = b.poi_id AND a.version < b.version
WHERE METRES(a, b) > 100
