-- uses: parsed_site_records
SELECT site_id, geo_coordinates, lon, lat,
       CASE WHEN coalesce(geo_coordinates, '') = '' THEN 'missing'
            WHEN lat IS NULL THEN 'unreadable'
            WHEN lon BETWEEN 47.2 AND 55.1 AND lat BETWEEN 5.9 AND 15.0 THEN 'swapped'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'off_globe'
            ELSE 'outside' END AS reason
FROM parsed_site_records
WHERE change_id IS NULL AND NOT is_clean
