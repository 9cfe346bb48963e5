-- uses: assessed_responses, poi_json_ingest
WITH actions AS (
    SELECT area_id,
           CASE WHEN area_id NOT IN (SELECT area_id FROM fetch_areas) THEN 'removed'
                WHEN area_id IN (SELECT area_id FROM assessed_responses WHERE entries IS NOT NULL) THEN 'replaced'
                ELSE 'kept' END AS action
    FROM (SELECT area_id FROM fetch_areas UNION SELECT area_id FROM fetched_pois)
), earlier AS (
    SELECT DISTINCT area_id, type, id, true AS was_there FROM fetched_pois
), later AS (
    SELECT area_id, type, id, true AS is_there FROM fetched_pois JOIN actions USING (area_id) WHERE action = 'kept'
    UNION
    SELECT area_id, type, poi_id, true FROM poi_json_ingest JOIN actions USING (area_id) WHERE action = 'replaced'
)
SELECT area_id, action, count(was_there) AS elements_before, count(is_there) AS elements_after,
       count(is_there) FILTER (was_there IS NULL) AS added, count(was_there) FILTER (is_there IS NULL) AS dropped
FROM actions LEFT JOIN (SELECT * FROM earlier FULL JOIN later USING (area_id, type, id)) USING (area_id)
GROUP BY area_id, action
