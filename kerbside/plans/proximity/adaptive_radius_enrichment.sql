-- uses: staged_sites, map_distances
WITH radii AS (
    SELECT site_id, min(100::BIGINT << doublings) AS radius_m
    FROM (SELECT site_id, min(distance_m) AS closest FROM map_distances GROUP BY site_id)
    JOIN range(20) steps(doublings) ON closest <= (100::BIGINT << doublings)
    GROUP BY site_id
), near AS (
    SELECT * FROM radii JOIN map_distances USING (site_id) WHERE distance_m <= radius_m
)
SELECT site_id, radius_m, count(poi_id) AS total_num_pois,
       count(*) FILTER (category = 'fast_food') AS num_fast_food,
       count(*) FILTER (category = 'fuel') AS num_fuel_stations,
       count(*) FILTER (category = 'supermarket') AS num_supermarkets,
       first(category ORDER BY distance_m, category) AS closest_category, min(distance_m) AS closest_m
FROM staged_sites LEFT JOIN near USING (site_id)
GROUP BY site_id, radius_m
