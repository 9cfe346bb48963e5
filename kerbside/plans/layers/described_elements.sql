-- The rows of bronze, of the map extract and of its edits, with all that their own fields tell.
WITH elements AS (
    SELECT 'bronze' AS source, * FROM fetched_pois
    UNION ALL BY NAME
    (SELECT DISTINCT ON (type, id) 'map' AS source, * FROM map_elements)
    UNION ALL BY NAME
    (SELECT DISTINCT ON (change_id) 'edit' AS source, * FROM element_changes)
), tested AS (
    SELECT * EXCLUDE (lat, lon),
           if(lat IS NULL OR isnan(lat), center.lat, lat) AS raw_lat,
           if(lon IS NULL OR isnan(lon), center.lon, lon) AS raw_lon,
           lower(tags['opening_hours']) AS hours_text
    FROM elements
)
SELECT *, id AS poi_id,
       if(raw_lat BETWEEN -90 AND 90, raw_lat, NULL) AS lat,
       if(raw_lon BETWEEN -180 AND 180, raw_lon, NULL) AS lon,
       CASE WHEN tags['amenity'] IN ('fast_food', 'fuel') THEN tags['amenity']
            WHEN tags['shop'] = 'supermarket' THEN 'supermarket' END AS category,
       type IN ('node', 'way')
           AND (tags['shop'] LIKE '%supermarket%' OR tags['shop'] LIKE '%convenience%'
                OR tags['amenity'] IN ('fast_food', 'fuel')) AS is_candidate,
       (lower(tags['toilets']) = 'yes') IS TRUE AS has_toilet,
       (tags['internet_access'] ILIKE '%yes%' OR tags['internet_access'] ILIKE '%wlan%'
           OR lower(tags['wifi']) = 'yes') IS TRUE AS has_wifi,
       ('yes' IN (lower(tags['indoor_seating']), lower(tags['outdoor_seating']))) IS TRUE AS has_seating,
       (contains(hours_text, '24/7')
           OR regexp_matches(hours_text, '(^|[^\pL\pN_])mo-su[^\pL\pN_\n].*24:00')
           OR regexp_matches(hours_text, '(^|[^\pL\pN_])00:00[-–]24:00($|[^\pL\pN_])')) IS TRUE AS open_24hr,
       nullif(tags['brand'], '') AS brand
FROM tested
