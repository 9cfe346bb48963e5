-- uses: kept_copies
SELECT category, type, poi_id, lat, lon, area_id, tags['name'] AS name,
       coalesce(cardinality(tags), 0)::INT AS tag_count, coalesce(len(nodes), 0)::INT AS node_count
FROM kept_copies
