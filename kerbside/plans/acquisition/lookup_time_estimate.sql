-- uses: assessed_responses, staged_sites
WITH prices AS (
    SELECT split_part(area_id, '_', 1) AS scope,
           sum(greatest(duration_ms, 1000)) / 60000 / nullif(count(entries), 0) AS price
    FROM assessed_responses
    GROUP BY scope
)
SELECT count(*) AS planned_lookups, if(count(price) = count(*), sum(price), NULL) AS planned_minutes,
       (SELECT count(*) FROM staged_sites) AS per_site_lookups,
       (SELECT sum(price) FROM staged_sites, prices WHERE scope = 'site') AS per_site_minutes,
       (SELECT sum(price) FROM staged_sites, prices WHERE scope = 'site') / planned_minutes AS speed_up
FROM fetch_areas LEFT JOIN prices ON scope = split_part(area_id, '_', 1)
