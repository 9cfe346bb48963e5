-- uses: map_pois, bronze_silver_etl
WITH RECURSIVE unserved AS (
    SELECT type, poi_id, lat, lon FROM map_pois ANTI JOIN bronze_silver_etl USING (type, poi_id)
    WHERE lat BETWEEN 47.2 AND 55.1 AND lon BETWEEN 5.9 AND 15.0
), queue AS (
    SELECT a.type, a.poi_id, a.lat, a.lon, count(*) AS score,
           row_number() OVER (ORDER BY count(*) DESC, a.type, a.poi_id) AS turn
    FROM unserved a JOIN unserved b ON METRES(a, b) <= 100
    GROUP BY a.type, a.poi_id, a.lat, a.lon
    HAVING count(*) >= 3
), rivals AS MATERIALIZED (
    SELECT a.turn, list(b.turn) AS too_near FROM queue a JOIN queue b ON METRES(a, b) <= 200 GROUP BY a.turn
), walk(waiting) AS (
    SELECT list(turn ORDER BY turn) FROM queue
    UNION ALL
    SELECT [later FOR later IN waiting IF NOT list_contains(too_near, later)]
    FROM walk JOIN rivals ON turn = waiting[1]
)
SELECT * EXCLUDE (turn) FROM queue WHERE turn IN (SELECT waiting[1] FROM walk)
