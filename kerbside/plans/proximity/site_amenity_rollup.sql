-- uses: staged_sites, silver_build, poi_features
SELECT site_id, count(poi_id) AS total_num_pois,
       count(*) FILTER (category = 'fast_food') AS num_fast_food,
       count(*) FILTER (category = 'fuel') AS num_fuel_stations,
       count(*) FILTER (category = 'supermarket') AS num_supermarkets,
       first(category ORDER BY distance_m, category) AS closest_category, min(distance_m) AS closest_m,
       count(*) FILTER (open_24hr) AS num_open_24hr,
       bool_or(has_toilet) IS TRUE AS any_toilet, bool_or(has_wifi) IS TRUE AS any_wifi,
       bool_or(has_seating) IS TRUE AS any_seating, bool_or(is_big) IS TRUE AS any_big_brand
FROM staged_sites
LEFT JOIN (silver_build JOIN poi_features f USING (category, type, poi_id)) USING (site_id)
LEFT JOIN brand_names ON spelling = lower(trim(f.brand, ' '))
GROUP BY site_id
