-- uses: silver_build, bronze_silver_etl
SELECT p.*, if(EXISTS (FROM fetched_pois f WHERE f.type = p.type AND f.id = p.poi_id),
               'fetched_differently', 'not_fetched') AS finding
FROM bronze_silver_etl p ANTI JOIN silver_build USING (site_id, category, type, poi_id)
UNION ALL
SELECT p.*, if(EXISTS (FROM map_elements m WHERE m.type = p.type AND m.id = p.poi_id),
               'changed_on_map', 'gone_from_map')
FROM silver_build p ANTI JOIN bronze_silver_etl USING (site_id, category, type, poi_id)
