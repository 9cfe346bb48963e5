-- uses: kept_copies
WITH RECURSIVE numbered AS (
    SELECT category, tags, row_number() OVER (ORDER BY category, type, poi_id) AS poi,
           count(*) OVER (PARTITION BY category) AS total
    FROM kept_copies
), singles AS (
    SELECT category, total, tag_key, list(poi) AS holders
    FROM (SELECT *, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value FROM numbered)
    WHERE tag_value IS NOT NULL AND tag_key NOT IN ('amenity', 'shop', 'name')
    GROUP BY category, total, tag_key
    HAVING count(*) * 5 >= total
), grown AS (
    SELECT category, total, [tag_key] AS members, holders FROM singles
    UNION ALL
    SELECT g.category, g.total, list_append(members, tag_key), list_intersect(g.holders, s.holders)
    FROM grown g JOIN singles s ON s.category = g.category AND tag_key > members[-1]
    WHERE len(list_intersect(g.holders, s.holders)) * 5 >= g.total
)
SELECT category, array_to_string(members, '|') AS tag_keys, len(members)::INT AS set_size,
       len(holders) AS pois, len(holders) / total AS support
FROM grown
