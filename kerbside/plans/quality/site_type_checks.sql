-- uses: parsed_site_records
WITH cells AS (
    SELECT id AS site_id, column_name, raw_value, trim(raw_value, ' ') AS text
    FROM charging_sites
    UNPIVOT (raw_value FOR column_name IN (postal_code, geo_coordinates, charge_points, max_power_kw, opened_on))
)
SELECT site_id, column_name, raw_value
FROM cells JOIN parsed_site_records USING (site_id)
WHERE change_id IS NULL AND text != '' AND NOT CASE column_name
    WHEN 'postal_code' THEN regexp_full_match(text, '\d{5}')
    WHEN 'geo_coordinates' THEN lat IS NOT NULL
    WHEN 'charge_points' THEN regexp_full_match(text, '\d+') AND try_cast(text AS DOUBLE) <= 2147483647
    WHEN 'max_power_kw' THEN regexp_full_match(text, '\d+(\.\d+)?')
    ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND (try_cast(text AS DATE) >= DATE '0001-01-01') IS TRUE END
