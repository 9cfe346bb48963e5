-- uses: map_distances
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY distance_m, type, poi_id)::INT AS poi_rank,
       category, type, poi_id, distance_m
FROM map_distances
QUALIFY poi_rank <= 5
