-- uses: staged_sites, map_edit_merge
SELECT site_id, count(poi_id) AS total_num_pois,
       count(*) FILTER (category = 'fast_food') AS num_fast_food,
       count(*) FILTER (category = 'fuel') AS num_fuel_stations,
       count(*) FILTER (category = 'supermarket') AS num_supermarkets,
       first(category ORDER BY METRES(s, p), category) AS closest_category
FROM staged_sites s LEFT JOIN map_edit_merge p ON category IS NOT NULL AND METRES(s, p) <= 100
GROUP BY site_id
