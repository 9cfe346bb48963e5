-- uses: valid_boxes, box_candidates, candidate_pois
WITH RECURSIVE placed AS (
    SELECT area_id, 'q' AS path, min_lat, min_lon, max_lat, max_lon, lat, lon
    FROM box_candidates JOIN valid_boxes USING (area_id) JOIN candidate_pois USING (type, poi_id)
    UNION ALL
    SELECT area_id, path || (2 * (lat >= mid_lat)::INT + (lon >= mid_lon)::INT),
           if(lat >= mid_lat, mid_lat, min_lat), if(lon >= mid_lon, mid_lon, min_lon),
           if(lat >= mid_lat, max_lat, mid_lat), if(lon >= mid_lon, max_lon, mid_lon), lat, lon
    FROM (
        SELECT *, (min_lat + max_lat) / 2 AS mid_lat, (min_lon + max_lon) / 2 AS mid_lon
        FROM placed
        WHERE length(path) <= 16
        QUALIFY count(*) OVER (PARTITION BY area_id, path) > 50
    )
)
SELECT area_id, path, min_lat, min_lon, max_lat, max_lon, count(*) AS candidates
FROM placed
GROUP BY area_id, path, min_lat, min_lon, max_lat, max_lon
HAVING count(*) <= 50 OR length(path) = 17
