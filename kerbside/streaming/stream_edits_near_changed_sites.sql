-- uses: parsed_site_records, described_elements
WITH upserts AS MATERIALIZED (
    SELECT * FROM parsed_site_records WHERE op = 'upsert' AND is_clean
)
SELECT s.change_id AS site_change_id, e.change_id AS element_change_id, site_id, type, poi_id, category,
       METRES(s, e) AS distance_m, (epoch_us(edited_at) - epoch_us(changed_at)) // 1000000 AS lag_seconds
FROM upserts s JOIN described_elements e ON edited_at BETWEEN changed_at AND changed_at + INTERVAL 168 HOUR
WHERE e.op IN ('create', 'modify') AND is_candidate AND category IS NOT NULL AND METRES(s, e) <= 100
