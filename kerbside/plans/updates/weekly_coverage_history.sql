-- uses: parsed_site_records, described_elements
WITH mondays AS (
    SELECT DISTINCT date_trunc('week', moment AT TIME ZONE 'UTC')::DATE + 7 AS as_of
    FROM (SELECT changed_at AS moment FROM site_changes UNION SELECT edited_at FROM element_changes)
), sites_then AS (
    SELECT as_of, site_id, lat, lon
    FROM mondays JOIN parsed_site_records
      ON change_id IS NULL OR (op IN ('upsert', 'delete') AND changed_at AT TIME ZONE 'UTC' < as_of)
    QUALIFY row_number() OVER (PARTITION BY as_of, site_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND is_clean AND op IS DISTINCT FROM 'delete'
), pois_then AS (
    SELECT as_of, lat, lon
    FROM mondays JOIN described_elements
      ON source = 'map' OR (op IN ('create', 'modify', 'delete') AND edited_at AT TIME ZONE 'UTC' < as_of)
    QUALIFY row_number() OVER (PARTITION BY as_of, type, poi_id ORDER BY version DESC, change_id DESC NULLS FIRST) = 1
        AND is_candidate AND op IS DISTINCT FROM 'delete' AND category IS NOT NULL AND lat + lon IS NOT NULL
), pairs_then AS (
    SELECT s.as_of, site_id FROM sites_then s JOIN pois_then p ON s.as_of = p.as_of AND METRES(s, p) <= 100
)
SELECT as_of,
       (SELECT count(*) FROM sites_then t WHERE t.as_of = m.as_of) AS sites,
       (SELECT count(*) FROM pois_then t WHERE t.as_of = m.as_of) AS pois,
       (SELECT count(*) FROM pairs_then t WHERE t.as_of = m.as_of) AS pairs,
       (SELECT count(DISTINCT site_id) FROM pairs_then t WHERE t.as_of = m.as_of) AS covered_sites
FROM mondays m
