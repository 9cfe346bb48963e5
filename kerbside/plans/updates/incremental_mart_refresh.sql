-- uses: staged_sites, candidate_pois, site_register_merge, map_edit_merge
WITH sites AS (
    SELECT false AS is_new, * FROM staged_sites
    UNION ALL
    SELECT true, * EXCLUDE (last_change_id) FROM site_register_merge
), pois AS (
    SELECT false AS is_new, category, lat, lon FROM candidate_pois
    UNION ALL
    SELECT true, category, lat, lon FROM map_edit_merge
), marts AS (
    SELECT s.is_new, site_id, (locality, postal_code, state, operator_id, operator_name, s.lon, s.lat) AS own,
           count(category) AS total, list(category ORDER BY category) AS categories,
           first(category ORDER BY METRES(s, p), category) AS closest
    FROM sites s LEFT JOIN pois p ON p.is_new = s.is_new AND category IS NOT NULL AND METRES(s, p) <= 100
    GROUP BY ALL
)
SELECT site_id, CASE WHEN a.total IS NULL THEN 'insert' WHEN b.total IS NULL THEN 'delete' ELSE 'update' END AS action,
       a.total AS old_total, b.total AS new_total, a.closest AS old_closest, b.closest AS new_closest
FROM (FROM marts WHERE NOT is_new) a FULL JOIN (FROM marts WHERE is_new) b USING (site_id)
WHERE (a.own, a.categories, a.closest) IS DISTINCT FROM (b.own, b.categories, b.closest)
