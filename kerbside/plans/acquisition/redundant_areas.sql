-- uses: valid_boxes
WITH circles AS (
    SELECT *, degrees(radius_m / 6371000) AS up, up / cos(radians(least(abs(lat) + up, 90))) AS across
    FROM fetch_areas
    WHERE starts_with(area_id, 'site_') AND abs(lat) <= 90 AND abs(lon) <= 180 AND radius_m >= 0
), rectangles AS (
    SELECT * FROM valid_boxes
    UNION ALL
    SELECT area_id, lat - up, lon - across, lat + up, lon + across FROM circles
)
SELECT r.area_id, first(b.area_id ORDER BY b.min_lat, b.min_lon, -b.max_lat, -b.max_lon, b.area_id) AS covered_by
FROM rectangles r JOIN valid_boxes b
  ON b.min_lat <= r.min_lat AND b.min_lon <= r.min_lon AND b.max_lat >= r.max_lat AND b.max_lon >= r.max_lon
WHERE r.min_lat <= 90 AND r.max_lat >= -90 AND r.min_lon <= 180 AND r.max_lon >= -180
GROUP BY r.area_id
HAVING covered_by != r.area_id
