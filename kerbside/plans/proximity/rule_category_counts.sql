-- uses: staged_sites, described_elements
WITH classified AS (
    SELECT lat, lon, arg_min(r.category, rule_rank) AS category
    FROM described_elements
    JOIN category_rules r ON CASE match_kind WHEN 'equals' THEN tags[tag_key] = tag_value
                                             WHEN 'contains' THEN contains(tags[tag_key], tag_value) END
    WHERE source = 'map' AND type IN ('node', 'way')
    GROUP BY type, id, lat, lon
)
SELECT site_id, category, count(*) AS pois, min(METRES(s, p)) AS closest_m
FROM staged_sites s JOIN classified p ON METRES(s, p) <= 100
GROUP BY site_id, category
