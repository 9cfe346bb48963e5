-- uses: silver_build
WITH filed AS (
    SELECT area_id, type, id, max(fetched_at) AS latest, count(*) OVER (PARTITION BY type, id) = 1 AS is_exclusive,
           EXISTS (FROM silver_build p WHERE p.type = f.type AND p.poi_id = f.id) AS is_useful
    FROM fetched_pois f
    GROUP BY area_id, type, id
)
SELECT coalesce(a.area_id, f.area_id) AS area_id,
       CASE WHEN count(a.area_id) = 0 THEN 'leftover' WHEN count(id) = 0 THEN 'no_rows' ELSE 'current' END
           AS file_status,
       count(id) AS elements, count(*) FILTER (is_exclusive) AS exclusive_elements,
       count(*) FILTER (is_useful) AS useful_elements,
       count(*) FILTER (is_useful) / nullif(count(id), 0) AS useful_share, max(latest) AS last_fetched_at
FROM fetch_areas a FULL JOIN filed f ON a.area_id = f.area_id
GROUP BY coalesce(a.area_id, f.area_id)
