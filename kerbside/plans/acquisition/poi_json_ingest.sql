-- uses: assessed_responses
WITH latest AS (
    SELECT area_id, entries FROM assessed_responses
    WHERE entries IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY response_id DESC) = 1
), listed AS (
    SELECT area_id, generate_subscripts(entries, 1) - 1 AS file_pos, unnest(entries) AS entry FROM latest
), numbered AS (
    SELECT *, [if(regexp_full_match(text, ' *[-+.0-9eE]+ *'), try_cast(text AS DOUBLE), NULL)
               FOR text IN json_extract_string(entry, ['$.lat', '$.lon', '$.center.lat', '$.center.lon'])] AS numbers
    FROM listed
)
SELECT area_id, file_pos, split_part(area_id, '_', 1) AS scope,
       if(contains(area_id, '_'), substr(area_id, strpos(area_id, '_') + 1), NULL) AS scope_id,
       entry ->> '$.type' AS type, (entry ->> '$.id')::BIGINT AS poi_id,
       numbers[1] AS lat, numbers[2] AS lon, numbers[3] AS center_lat, numbers[4] AS center_lon,
       entry ->> '$.tags.name' AS name,
       coalesce(len(json_keys(entry, '$.tags')), 0)::INT AS tag_count,
       coalesce(json_array_length(entry, '$.nodes'), 0)::INT AS node_count
FROM numbered
WHERE json_type(entry, '$.type') = 'VARCHAR' AND json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
