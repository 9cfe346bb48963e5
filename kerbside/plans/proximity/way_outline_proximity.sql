-- uses: staged_sites, candidate_pois, way_entries
WITH projected AS (
    SELECT site_id, poi_id, METRES(s, p) AS center_m, abs(there.lon - here.lon) < 180 AS is_segment,
           6371000 * cos(radians(s.lat)) * radians(here.lon - s.lon) AS x1, 6371000 * radians(here.lat - s.lat) AS y1,
           6371000 * cos(radians(s.lat)) * radians(there.lon - s.lon) AS x2, 6371000 * radians(there.lat - s.lat) AS y2
    FROM staged_sites s, candidate_pois p JOIN way_entries ON type = 'way' AND way_id = poi_id
), measured AS (
    SELECT site_id, poi_id, center_m,
           CASE WHEN is_segment AND x1 * (x2 - x1) + y1 * (y2 - y1) < 0 AND x2 * (x2 - x1) + y2 * (y2 - y1) > 0
                THEN abs(x1 * y2 - x2 * y1) / sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))
                ELSE sqrt(x1 * x1 + y1 * y1) END AS distance_m
    FROM projected
)
SELECT site_id, poi_id, min(distance_m) AS outline_m, center_m, (center_m <= 100) IS NOT TRUE AS missed_by_center
FROM measured
WHERE distance_m <= 100
GROUP BY site_id, poi_id, center_m
