-- uses: staged_sites, silver_build, poi_features, weekly_opening_intervals
WITH bitmaps AS (
    SELECT category, type, poi_id,
           bit_or(rpad(repeat('0', open_minute) || repeat('1', close_minute - open_minute), 10080, '0')::BIT) AS bits
    FROM weekly_opening_intervals
    GROUP BY ALL
), combined AS (
    SELECT site_id, count(bits) AS pois_with_hours, coalesce(bit_or(bits)::VARCHAR, repeat('0', 10080)) AS any_open,
           count(*) FILTER (bit_count(bits) = 10080) AS always_open_pois,
           count(*) FILTER (bit_count(bits) < 10080 AND open_24hr) AS false_24hr_pois
    FROM staged_sites
    LEFT JOIN silver_build USING (site_id)
    LEFT JOIN (bitmaps JOIN poi_features USING (category, type, poi_id)) USING (category, type, poi_id)
    GROUP BY site_id
)
SELECT site_id, pois_with_hours, bit_count(any_open::BIT)::INT AS open_minutes,
       least(coalesce(list_max([length(gap) FOR gap IN regexp_extract_all(repeat(any_open, 2), '0+')]), 0), 10080)::INT
           AS longest_gap_minutes,
       always_open_pois, false_24hr_pois
FROM combined
