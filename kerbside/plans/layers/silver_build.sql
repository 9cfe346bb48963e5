-- uses: staged_sites, kept_copies
SELECT site_id, category, type, poi_id, METRES(s, p) AS distance_m
FROM staged_sites s JOIN kept_copies p ON METRES(s, p) <= 100
