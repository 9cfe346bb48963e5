-- uses: way_entries
WITH ways AS (
    SELECT DISTINCT id AS way_id, nodes,
           if(center.lat BETWEEN -90 AND 90 AND center.lon BETWEEN -180 AND 180, center, NULL) AS given
    FROM map_elements
    WHERE type = 'way'
), shapes AS (
    SELECT way_id, count(*) - count(here.lat) AS unlocated, sum(METRES(here, there)) AS walked,
           {'lat': (min(here.lat) + max(here.lat)) / 2, 'lon': (min(here.lon) + max(here.lon)) / 2} AS mid
    FROM way_entries
    GROUP BY way_id
)
SELECT way_id, coalesce(len(nodes), 0)::INT AS listed_nodes, coalesce(unlocated, 0)::INT AS unlocated_nodes,
       (len(nodes) >= 4 AND nodes[1] = nodes[-1]) IS TRUE AS is_closed, mid.lat AS mid_lat, mid.lon AS mid_lon,
       coalesce(walked, 0) AS length_m, METRES(mid, given) AS center_offset_m
FROM ways LEFT JOIN shapes USING (way_id)
