-- uses: staged_sites, silver_build, poi_features
SELECT s.*,
       count(poi_id) OVER site AS total_num_pois,
       count(*) FILTER (category = 'fast_food') OVER site AS num_fast_food,
       count(*) FILTER (category = 'fuel') OVER site AS num_fuel_stations,
       count(*) FILTER (category = 'supermarket') OVER site AS num_supermarkets,
       first_value(category) OVER (site ORDER BY distance_m, category) AS closest_category,
       has_toilet, has_wifi, has_seating, open_24hr, brand
FROM staged_sites s
LEFT JOIN (silver_build JOIN poi_features USING (category, type, poi_id)) USING (site_id)
WINDOW site AS (PARTITION BY site_id)
