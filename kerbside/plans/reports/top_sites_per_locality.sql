-- uses: staged_sites, site_amenity_rollup
WITH scored AS (
    SELECT state, locality, site_id, total_num_pois,
           any_toilet::INT + any_wifi::INT + any_seating::INT + (num_open_24hr > 0)::INT AS amenities,
           (sign(num_fast_food) + sign(num_fuel_stations) + sign(num_supermarkets))::INT AS categories
    FROM staged_sites JOIN site_amenity_rollup USING (site_id)
    WHERE locality IS NOT NULL AND total_num_pois > 0
)
SELECT state, locality,
       row_number() OVER (PARTITION BY state, locality
                          ORDER BY amenities DESC, categories DESC, total_num_pois DESC, site_id)::INT AS site_rank,
       site_id, amenities, categories, total_num_pois
FROM scored
QUALIFY site_rank <= 3
