-- Each entry of each way's node list, with its position and that of the next entry where known.
WITH ways AS (
    SELECT DISTINCT id AS way_id, nodes FROM map_elements WHERE type = 'way'
), points AS (
    SELECT DISTINCT id, lat, lon FROM map_elements
    WHERE type = 'node' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), entries AS (
    SELECT way_id, unnest(nodes) AS id, unnest(nodes[2:]) AS next_id FROM ways
)
SELECT way_id, {'lat': a.lat, 'lon': a.lon} AS here, {'lat': b.lat, 'lon': b.lon} AS there
FROM entries LEFT JOIN points a USING (id) LEFT JOIN points b ON b.id = next_id
