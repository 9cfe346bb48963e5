-- uses: parsed_site_records
WITH points AS (
    SELECT * FROM parsed_site_records WHERE change_id IS NULL AND lat IS NOT NULL
), edges AS (
    SELECT state AS ring, unnest(border[:-2]) AS a, unnest(border[2:]) AS b FROM state_borders
), holders AS (
    SELECT site_id, ring
    FROM points p JOIN edges ON p.lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY site_id, ring
    HAVING count(*) FILTER ((a.lat > p.lat) != (b.lat > p.lat)
                            AND p.lon < a.lon + (p.lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)) % 2 = 1
        OR bool_or((b.lon - a.lon) * (p.lat - a.lat) = (b.lat - a.lat) * (p.lon - a.lon)
                   AND p.lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
)
SELECT site_id, state AS declared_state, min(ring) AS located_state,
       CASE WHEN min(ring) IS NULL THEN 'outside'
            WHEN state IS NULL THEN 'undeclared'
            WHEN lower(trim(state, ' ')) = lower(trim(min(ring), ' ')) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM points LEFT JOIN holders USING (site_id)
GROUP BY site_id, state
