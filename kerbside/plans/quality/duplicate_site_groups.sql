-- uses: staged_sites
WITH RECURSIVE links AS (
    SELECT a.site_id AS member, b.site_id AS other_id
    FROM staged_sites a JOIN staged_sites b ON a.operator_id = b.operator_id AND METRES(a, b) <= 10
), reached(site_id, member) AS (
    SELECT member, member FROM links
    UNION
    SELECT site_id, other_id FROM reached JOIN links USING (member)
)
SELECT site_id, min(member) AS group_key, count(*) AS group_size, operator_id
FROM reached JOIN staged_sites USING (site_id)
GROUP BY site_id, operator_id
HAVING count(*) > 1
