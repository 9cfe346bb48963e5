-- Each response once, with its entries if it is good.
SELECT *, CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[')
               THEN json_extract(body, '$[*]') END AS entries
FROM (SELECT DISTINCT * FROM area_responses)
