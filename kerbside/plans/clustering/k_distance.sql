-- uses: staged_sites, site_neighbours
SELECT site_id, min(distance_m) AS nearest_m, min(other_id) FILTER (place = 4) AS kth_site_id,
       min(distance_m) FILTER (place = 4) AS k_distance_m
FROM staged_sites LEFT JOIN site_neighbours USING (site_id)
GROUP BY site_id
