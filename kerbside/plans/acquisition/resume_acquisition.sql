-- uses: assessed_responses, poi_json_ingest, box_candidates, circle_candidates
SELECT area_id, type, poi_id, 'response' AS origin
FROM poi_json_ingest SEMI JOIN fetch_areas USING (area_id)
UNION
SELECT area_id, type, poi_id, 'extract'
FROM (FROM box_candidates UNION ALL BY NAME FROM circle_candidates)
WHERE area_id NOT IN (SELECT area_id FROM assessed_responses WHERE entries IS NOT NULL)
