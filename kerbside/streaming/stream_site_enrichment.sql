-- uses: parsed_site_records, map_pois
WITH upserts AS MATERIALIZED (
    SELECT * FROM parsed_site_records WHERE op = 'upsert' AND is_clean
)
SELECT s.change_id, site_id, s.lon, s.lat, count(poi_id) AS total_num_pois,
       count(*) FILTER (category = 'fast_food') AS num_fast_food,
       count(*) FILTER (category = 'fuel') AS num_fuel_stations,
       count(*) FILTER (category = 'supermarket') AS num_supermarkets,
       first(category ORDER BY METRES(s, p), category) AS closest_category,
       bool_or(has_toilet) IS TRUE AS any_toilet, bool_or(has_wifi) IS TRUE AS any_wifi,
       bool_or(has_seating) IS TRUE AS any_seating, bool_or(open_24hr) IS TRUE AS any_open_24hr
FROM upserts s LEFT JOIN map_pois p ON METRES(s, p) <= 100
GROUP BY s.change_id, site_id, s.lon, s.lat
