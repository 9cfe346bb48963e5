-- uses: staged_sites, map_pois
SELECT site_id, category, type, poi_id, METRES(s, p) AS distance_m
FROM staged_sites s JOIN map_pois p ON METRES(s, p) <= 100
