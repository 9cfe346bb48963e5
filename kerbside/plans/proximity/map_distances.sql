-- The distance from every clean site to every map POI.
-- uses: staged_sites, map_pois
SELECT site_id, category, type, poi_id, has_toilet, open_24hr, METRES(s, p) AS distance_m
FROM staged_sites s, map_pois p
