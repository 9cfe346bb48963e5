-- uses: staged_pois, silver_build
WITH named AS (
    SELECT *, nullif(lower(trim(name, ' ')), '') AS name_key FROM staged_pois
)
SELECT n.category, n.poi_id AS node_id, w.poi_id AS way_id, name_key, METRES(n, w) AS distance_m,
       (SELECT count(*) FROM silver_build a JOIN silver_build b USING (site_id, category)
        WHERE a.category = n.category AND a.type = 'node' AND a.poi_id = n.poi_id
          AND b.type = 'way' AND b.poi_id = w.poi_id) AS sites_counting_both
FROM named n JOIN named w USING (category, name_key)
WHERE n.type = 'node' AND w.type = 'way' AND METRES(n, w) <= 50
