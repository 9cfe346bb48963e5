-- uses: parsed_site_records, map_pois
WITH on_globe AS MATERIALIZED (
    SELECT * FROM parsed_site_records
    WHERE change_id IS NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT site_id, category, type, poi_id, METRES(s, p) AS distance_m, NOT is_clean AS is_outlier
FROM on_globe s JOIN map_pois p ON METRES(s, p) <= 100
