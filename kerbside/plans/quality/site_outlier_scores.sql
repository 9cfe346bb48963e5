-- uses: site_neighbours, k_distance
WITH reaches AS (
    SELECT n.site_id, avg(greatest(distance_m, k_distance_m, 1)) AS reach
    FROM site_neighbours n JOIN k_distance k ON k.site_id = other_id AND k_distance_m IS NOT NULL
    GROUP BY n.site_id
)
SELECT k.site_id, own.reach AS mean_reach_m, own.reach * avg(1 / other.reach) AS outlier_score
FROM k_distance k
LEFT JOIN reaches own USING (site_id)
LEFT JOIN site_neighbours USING (site_id)
LEFT JOIN reaches other ON other.site_id = other_id
GROUP BY k.site_id, own.reach
