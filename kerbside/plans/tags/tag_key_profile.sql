-- uses: kept_copies
WITH sized AS (
    SELECT category, tags, count(*) OVER (PARTITION BY category) AS in_category, count(*) OVER () AS in_all
    FROM kept_copies
), counted AS (
    SELECT category, tag_key, in_category, in_all, count(*) AS pois, count(DISTINCT tag_value) AS distinct_values
    FROM (SELECT *, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value FROM sized)
    WHERE tag_value IS NOT NULL
    GROUP BY ALL
)
SELECT category, tag_key, pois, distinct_values, pois / in_category AS share,
       (pois / in_category) / (sum(pois) OVER (PARTITION BY tag_key) / in_all) AS lift,
       count(*) OVER (PARTITION BY tag_key)::INT AS categories
FROM counted
