-- The four nearest other sites of each site.
-- uses: staged_sites
SELECT a.site_id, b.site_id AS other_id, METRES(a, b) AS distance_m,
       row_number() OVER (PARTITION BY a.site_id ORDER BY METRES(a, b), b.site_id) AS place
FROM staged_sites a JOIN staged_sites b ON a.site_id != b.site_id
QUALIFY place <= 4
