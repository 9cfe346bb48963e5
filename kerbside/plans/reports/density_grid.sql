-- uses: staged_sites, staged_pois, sites_without_pois
WITH points AS (
    SELECT lat, lon, 'site' AS kind FROM staged_sites
    UNION ALL
    SELECT lat, lon, 'bare site' FROM sites_without_pois
    UNION ALL
    SELECT lat, lon, category FROM staged_pois WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y, floor(lon * cells_per_degree)::INT AS cell_x,
       count(*) FILTER (kind = 'site') AS sites, count(*) FILTER (kind = 'bare site') AS sites_without_pois,
       count(*) FILTER (kind = 'fast_food') AS fast_food, count(*) FILTER (kind = 'fuel') AS fuel,
       count(*) FILTER (kind = 'supermarket') AS supermarket
FROM points, unnest([1, 10, 100]) zooms(cells_per_degree)
GROUP BY ALL
