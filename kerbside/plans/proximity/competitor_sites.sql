-- uses: staged_sites
WITH near AS (
    SELECT a.site_id, b.site_id AS other_id, b.operator_id, METRES(a, b) AS distance_m,
           a.operator_id != b.operator_id AS is_rival
    FROM staged_sites a JOIN staged_sites b ON METRES(a, b) <= 250
    WHERE a.operator_id IS NOT NULL AND b.operator_id IS NOT NULL
)
SELECT site_id, count(*) FILTER (NOT is_rival) - 1 AS own_sites, count(*) FILTER (is_rival) AS rival_sites,
       count(DISTINCT operator_id) FILTER (is_rival) AS rival_operators,
       first(other_id ORDER BY distance_m, other_id) FILTER (is_rival) AS nearest_rival_id,
       min(distance_m) FILTER (is_rival) AS nearest_rival_m
FROM near
GROUP BY site_id
