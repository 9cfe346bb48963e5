-- uses: branded_pois, silver_build
SELECT brand, brand IN (SELECT n.brand FROM brand_names n WHERE n.is_big) AS is_big,
       count(DISTINCT (category, type, poi_id)) AS pois, count(DISTINCT raw_brand) AS raw_spellings,
       count(DISTINCT (category, type, poi_id)) FILTER (site_id IS NOT NULL) AS pois_near_sites,
       count(DISTINCT site_id) AS sites
FROM branded_pois LEFT JOIN silver_build USING (category, type, poi_id)
GROUP BY brand
