-- uses: kept_copies, open_minutes
WITH runs AS (
    SELECT hours_text, min(moment)::INT AS open_minute, max(moment)::INT + 1 AS close_minute
    FROM (SELECT *, moment - row_number() OVER (PARTITION BY hours_text ORDER BY moment) AS run FROM open_minutes)
    GROUP BY hours_text, run
)
SELECT category, type, poi_id, open_minute, close_minute FROM kept_copies JOIN runs USING (hours_text)
