-- uses: kept_copies
WITH widths AS (
    SELECT category, count(DISTINCT tag_key)::INT AS table_tag_columns
    FROM (SELECT category, unnest(map_keys(tags)) AS tag_key FROM kept_copies)
    GROUP BY category
)
SELECT category, type, poi_id, tags['name'] AS name, tags['brand'] AS brand, tags['cuisine'] AS cuisine,
       tags['opening_hours'] AS opening_hours, tags['fuel:diesel'] AS fuel_diesel,
       tags['addr:postcode'] AS addr_postcode, list_count(map_values(tags))::INT AS filled_tags,
       table_tag_columns
FROM kept_copies JOIN widths USING (category)
