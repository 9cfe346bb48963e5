-- uses: kept_copies
WITH rejected AS (
    SELECT category, type, poi_id, 'lat' AS axis, area_id, raw_lat AS tested FROM kept_copies WHERE lat IS NULL
    UNION ALL
    SELECT category, type, poi_id, 'lon', area_id, raw_lon FROM kept_copies WHERE lon IS NULL
)
SELECT * EXCLUDE (tested), if(NOT isnan(tested), 'out_of_range', 'missing') AS reason,
       if(NOT isnan(tested), tested, NULL) AS raw_value
FROM rejected
