-- uses: staged_sites
WITH RECURSIVE near AS (
    SELECT a.site_id, b.site_id AS other_id, METRES(a, b) AS distance_m
    FROM staged_sites a JOIN staged_sites b ON METRES(a, b) * 6371008.8 / 6371000 <= 100
), counted AS (
    SELECT site_id, count(*) AS neighbours FROM near GROUP BY site_id
), near_core AS (
    SELECT * FROM near WHERE other_id IN (SELECT site_id FROM counted WHERE neighbours >= 4)
), reached(origin, site_id) AS (
    SELECT site_id, site_id FROM counted WHERE neighbours >= 4
    UNION
    SELECT origin, other_id FROM reached JOIN near_core USING (site_id)
), keyed AS (
    SELECT site_id AS other_id, min(origin) AS least_id FROM reached GROUP BY site_id
)
SELECT site_id, neighbours,
       CASE WHEN neighbours >= 4 THEN 'core' WHEN count(other_id) > 0 THEN 'border' ELSE 'noise' END AS role,
       first(least_id ORDER BY distance_m, other_id) AS cluster_key
FROM counted LEFT JOIN (near_core JOIN keyed USING (other_id)) USING (site_id)
GROUP BY site_id, neighbours
