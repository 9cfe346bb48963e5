-- uses: staged_sites, k_distance
WITH grouped AS (
    SELECT unnest(['all', 'state']) AS level, unnest([NULL, s.state]) AS state, k_distance_m AS d
    FROM k_distance JOIN staged_sites s USING (site_id)
    WHERE k_distance_m IS NOT NULL
), curves AS (
    SELECT *, row_number() OVER (curve ORDER BY d) - 1 AS i, count(*) OVER curve AS n,
           min(d) OVER curve AS low, max(d) OVER curve AS high
    FROM grouped
    WINDOW curve AS (PARTITION BY level, state)
), sags AS (
    SELECT *, if(high = low, 0, i / (n - 1) - (d - low) / (high - low)) AS sag FROM curves
)
SELECT level, state, count(*) AS sites, first(i ORDER BY sag DESC, i) AS elbow_index,
       first(d ORDER BY sag DESC, i) / 1000 AS eps_km, median(d) / 1000 AS median_km
FROM sags
GROUP BY level, state
