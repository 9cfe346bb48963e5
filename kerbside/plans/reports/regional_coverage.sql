-- uses: staged_sites, silver_build
SELECT CASE grouping(state, locality) WHEN 0 THEN 'locality' WHEN 1 THEN 'state' ELSE 'country' END AS level,
       state, locality, count(DISTINCT site_id) AS sites, count(*) FILTER (poi_id IS NULL) AS sites_without_pois,
       count(DISTINCT site_id) FILTER (category = 'fast_food') AS sites_with_fast_food,
       count(DISTINCT site_id) FILTER (category = 'fuel') AS sites_with_fuel,
       count(DISTINCT site_id) FILTER (category = 'supermarket') AS sites_with_supermarket,
       count(poi_id) AS pairs, count(DISTINCT category || ' ' || type || ' ' || poi_id) AS distinct_pois,
       count(DISTINCT site_id) FILTER (poi_id IS NOT NULL) / nullif(count(DISTINCT site_id), 0) AS coverage
FROM staged_sites LEFT JOIN silver_build USING (site_id)
GROUP BY ROLLUP (state, locality)
