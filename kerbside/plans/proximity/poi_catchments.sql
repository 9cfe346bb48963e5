-- uses: staged_sites, staged_pois, silver_build
WITH pairs AS (
    SELECT p.*, operator_id, count(*) OVER (PARTITION BY site_id) AS site_pairs
    FROM silver_build p JOIN staged_sites USING (site_id)
)
SELECT category, type, poi_id, count(site_id) AS sites, count(DISTINCT operator_id) AS operators,
       first(site_id ORDER BY distance_m, site_id) AS nearest_site_id, min(distance_m) AS nearest_m,
       count(*) FILTER (site_pairs = 1) AS dependent_sites
FROM staged_pois LEFT JOIN pairs USING (category, type, poi_id)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY category, type, poi_id
