-- uses: valid_boxes, candidate_pois
SELECT area_id, type, poi_id, category
FROM valid_boxes JOIN candidate_pois ON lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon
