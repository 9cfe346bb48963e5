-- uses: kept_copies
WITH pieces AS (
    SELECT category, type, poi_id, tag_key, lower(trim(unnest(string_split(whole, ';')), ' ')) AS tag_value
    FROM (SELECT *, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS whole FROM kept_copies)
), counted AS (
    SELECT category, tag_key, tag_value, count(DISTINCT (type, poi_id)) AS pois
    FROM pieces
    WHERE tag_value != ''
    GROUP BY ALL
)
SELECT category, tag_key,
       row_number() OVER (PARTITION BY category, tag_key ORDER BY pois DESC, tag_value)::INT AS value_rank,
       tag_value, pois
FROM counted
QUALIFY value_rank <= 10
