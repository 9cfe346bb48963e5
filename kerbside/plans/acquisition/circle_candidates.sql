-- uses: candidate_pois
WITH circles AS MATERIALIZED (
    SELECT * FROM fetch_areas
    WHERE starts_with(area_id, 'site_') AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT area_id, type, poi_id, category, METRES(c, p) AS distance_m
FROM circles c JOIN candidate_pois p ON METRES(c, p) <= radius_m
