-- uses: valid_boxes, box_candidates
SELECT a.area_id AS area_a, b.area_id AS area_b,
       greatest(a.min_lat, b.min_lat) AS min_lat, greatest(a.min_lon, b.min_lon) AS min_lon,
       least(a.max_lat, b.max_lat) AS max_lat, least(a.max_lon, b.max_lon) AS max_lon,
       (a.min_lat <= b.min_lat AND a.min_lon <= b.min_lon AND a.max_lat >= b.max_lat AND a.max_lon >= b.max_lon)
       OR (a.min_lat >= b.min_lat AND a.min_lon >= b.min_lon AND a.max_lat <= b.max_lat AND a.max_lon <= b.max_lon)
           AS is_nested,
       (SELECT count(*) FROM box_candidates x JOIN box_candidates y USING (type, poi_id)
        WHERE x.area_id = a.area_id AND y.area_id = b.area_id) AS shared_candidates
FROM valid_boxes a JOIN valid_boxes b ON a.area_id < b.area_id
WHERE a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon
