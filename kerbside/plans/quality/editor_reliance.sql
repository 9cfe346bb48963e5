-- uses: map_pois, bronze_silver_etl
WITH sources AS (
    SELECT uid, count(*) OVER (PARTITION BY site_id) AS editors
    FROM bronze_silver_etl JOIN map_pois USING (type, poi_id)
    GROUP BY site_id, uid
)
SELECT uid, count(DISTINCT (type, id)) AS elements,
       (SELECT count(*) FROM map_pois p WHERE p.uid IS NOT DISTINCT FROM m.uid) AS pois,
       (SELECT count(*) FROM map_pois p
        WHERE p.uid IS NOT DISTINCT FROM m.uid AND p.edited_at < TIMESTAMPTZ '2022-01-01 00:00:00+00') AS stale_pois,
       (SELECT count(*) FROM sources s WHERE s.uid IS NOT DISTINCT FROM m.uid) AS sites,
       (SELECT count(*) FROM sources s WHERE s.uid IS NOT DISTINCT FROM m.uid AND editors = 1) AS sole_source_sites
FROM map_elements m
GROUP BY uid
