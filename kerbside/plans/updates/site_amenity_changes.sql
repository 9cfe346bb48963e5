-- uses: staged_sites, described_elements, map_pois, map_edit_merge
WITH pois AS (
    SELECT false AS is_after, * FROM map_pois
    UNION ALL
    SELECT true, e.* FROM map_edit_merge m JOIN described_elements e USING (category, type, poi_id)
    WHERE source != 'bronze' AND change_id IS NOT DISTINCT FROM last_change_id
), offers AS (
    SELECT site_id, is_after, unnest(['toilet', 'wifi', 'seating', 'open_24hr']) AS amenity,
           unnest([has_toilet, has_wifi, has_seating, open_24hr]) AS is_offered
    FROM staged_sites s JOIN pois p ON METRES(s, p) <= 100
)
SELECT site_id, amenity, count(*) FILTER (NOT is_after) AS pois_before, count(*) FILTER (is_after) AS pois_after,
       if(bool_and(is_after), 'gained', 'lost') AS change
FROM offers
WHERE is_offered
GROUP BY site_id, amenity
HAVING count(DISTINCT is_after) = 1
