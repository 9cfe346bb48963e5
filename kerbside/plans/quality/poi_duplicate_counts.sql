-- uses: described_elements
WITH grouped AS (
    SELECT category, type, id, count(*) AS n, count(DISTINCT (lat, lon, list_sort(map_entries(tags)))) AS variants
    FROM described_elements
    WHERE source = 'bronze' AND category IS NOT NULL
    GROUP BY category, type, id
)
SELECT p.category, sum(p.n)::BIGINT AS copies, count(*) AS pois, (sum(p.n) - count(*))::BIGINT AS surplus_copies,
       count(*) FILTER (p.n > 1) AS repeated_pois, max(p.n) AS max_copies,
       count(*) FILTER (p.variants > 1) AS conflicting_pois, count(twin.id) AS shared_ids
FROM grouped p
LEFT JOIN grouped twin ON twin.category = p.category AND twin.id = p.id AND p.type = 'node' AND twin.type = 'way'
GROUP BY p.category
