-- uses: staged_sites, map_distances
WITH wants AS (
    SELECT site_id, unnest(['fast_food', 'fuel', 'supermarket', 'toilet', 'open_24hr']) AS need FROM staged_sites
), offers AS (
    SELECT *, unnest([category, if(has_toilet, 'toilet', NULL), if(open_24hr, 'open_24hr', NULL)]) AS need
    FROM map_distances
), best AS (
    SELECT site_id, need, min({'distance_m': distance_m, 'type': type, 'poi_id': poi_id}) AS poi
    FROM offers
    WHERE need IS NOT NULL
    GROUP BY site_id, need
)
SELECT site_id, need, poi.type, poi.poi_id, poi.distance_m FROM wants LEFT JOIN best USING (site_id, need)
