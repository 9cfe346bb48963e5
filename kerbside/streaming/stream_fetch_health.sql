-- uses: assessed_responses
SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) - quarters_back * INTERVAL 15 MINUTE AS window_start,
       split_part(area_id, '_', 1) AS scope, count(*) AS requests, count(entries) AS good,
       count(*) FILTER (len(entries) = 0) AS empty, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (entries IS NULL AND status IS DISTINCT FROM 429) AS failed,
       max(duration_ms) AS max_duration_ms
FROM assessed_responses, range(4) steps(quarters_back)
GROUP BY ALL
