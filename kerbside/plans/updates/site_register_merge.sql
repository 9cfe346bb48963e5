-- uses: parsed_site_records
SELECT site_id, locality, postal_code, state, operator_id, operator_name, lon, lat, change_id AS last_change_id
FROM parsed_site_records
WHERE change_id IS NULL OR op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND is_clean AND op IS DISTINCT FROM 'delete'
