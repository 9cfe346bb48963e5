-- uses: staged_sites, site_outliers, staged_pois
WITH findings AS (
    SELECT 'sites' AS subject, 'valid' AS finding FROM staged_sites
    UNION ALL
    SELECT 'sites', reason FROM site_outliers
    UNION ALL
    SELECT category, CASE WHEN lat IS NULL AND lon IS NULL THEN 'no_position' WHEN lat IS NULL THEN 'no_latitude'
                          WHEN lon IS NULL THEN 'no_longitude' ELSE 'valid' END
    FROM staged_pois
)
SELECT subject, finding, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share
FROM findings
GROUP BY subject, finding
