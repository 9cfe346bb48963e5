-- uses: staged_sites, site_amenity_rollup
WITH described AS (
    SELECT *, count(operator_name) OVER (PARTITION BY operator_id, operator_name) AS name_uses
    FROM staged_sites JOIN site_amenity_rollup USING (site_id)
)
SELECT operator_id, first(d.operator_name ORDER BY name_uses DESC, d.operator_name) AS operator_name,
       count(*) AS sites, avg(total_num_pois) AS mean_pois, median(total_num_pois) AS median_pois,
       avg((total_num_pois > 0)::INT) AS poi_share, avg(any_toilet::INT) AS toilet_share,
       avg(any_wifi::INT) AS wifi_share, avg(any_seating::INT) AS seating_share,
       avg((num_open_24hr > 0)::INT) AS open_24hr_share, avg(any_big_brand::INT) AS big_brand_share
FROM described d
GROUP BY operator_id
