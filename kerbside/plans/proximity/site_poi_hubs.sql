-- uses: staged_sites, silver_build
WITH RECURSIVE sharing AS (
    SELECT DISTINCT a.site_id, b.site_id AS other_id
    FROM silver_build a JOIN silver_build b USING (category, type, poi_id)
), reached(origin, site_id) AS (
    SELECT site_id, site_id FROM silver_build
    UNION
    SELECT origin, other_id FROM reached JOIN sharing USING (site_id)
), hubs AS (
    SELECT site_id, min(origin) AS hub_key FROM reached GROUP BY site_id
), middles AS (
    SELECT hub_key, avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM hubs JOIN staged_sites USING (site_id)
    GROUP BY hub_key
)
SELECT hub_key, count(DISTINCT site_id) AS sites, count(DISTINCT (category, type, poi_id)) AS pois,
       count(*) AS pairs, count(DISTINCT category)::INT AS categories, count(DISTINCT operator_id) AS operators,
       mean_lat AS lat, mean_lon AS lon
FROM hubs JOIN middles USING (hub_key) JOIN staged_sites USING (site_id) JOIN silver_build USING (site_id)
GROUP BY hub_key, mean_lat, mean_lon
