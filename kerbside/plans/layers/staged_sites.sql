-- uses: parsed_site_records
SELECT site_id, locality, postal_code, state, operator_id, operator_name, lon, lat
FROM parsed_site_records
WHERE change_id IS NULL AND is_clean
