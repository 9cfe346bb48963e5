-- uses: valid_boxes, staged_sites, site_register_merge
SELECT site_id, count(b.area_id) AS covering_boxes,
       first(b.area_id ORDER BY (max_lat - min_lat) * (max_lon - min_lon), b.area_id) AS area_id,
       count(b.area_id) = 0 AS needs_lookup
FROM site_register_merge
LEFT JOIN valid_boxes b ON lat - 9e-4 >= min_lat AND lat + 9e-4 <= max_lat
                       AND lon - 16e-4 >= min_lon AND lon + 16e-4 <= max_lon
WHERE site_id NOT IN (SELECT site_id FROM staged_sites)
GROUP BY site_id
