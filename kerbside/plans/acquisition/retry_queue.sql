-- uses: assessed_responses
WITH failures AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_answer' WHEN status = 200 THEN 'broken_body'
                   ELSE 'status_' || status END AS problem
    FROM assessed_responses
)
SELECT area_id, count(response_id) AS attempts, arg_max(problem, response_id) AS last_problem,
       CASE WHEN bool_or(status = 504) AND split_part(area_id, '_', 1) = 'cluster' THEN 'split'
            WHEN last_problem = 'status_429' THEN 'wait' ELSE 'ask' END AS advice
FROM fetch_areas LEFT JOIN failures USING (area_id)
GROUP BY area_id
HAVING count(entries) = 0
