-- The search boxes that can match anything.
SELECT area_id, min_lat, min_lon, max_lat, max_lon
FROM fetch_areas
WHERE starts_with(area_id, 'cluster_') AND min_lat <= max_lat AND min_lon <= max_lon
  AND isfinite(min_lat) AND isfinite(min_lon) AND isfinite(max_lat) AND isfinite(max_lon)
