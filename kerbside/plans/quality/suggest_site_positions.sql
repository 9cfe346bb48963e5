-- uses: staged_sites, site_outliers
WITH proposals AS (
    SELECT site_id, 1 AS preference, 'swap' AS method, o.lat AS new_lon, o.lon AS new_lat, 0 AS witnesses
    FROM site_outliers o
    WHERE reason = 'swapped'
    UNION ALL
    SELECT id, 2, 'postal_code', avg(lon), avg(lat), count(*)
    FROM charging_sites JOIN staged_sites USING (locality, postal_code)
    GROUP BY id
    UNION ALL
    SELECT id, 3, 'state', avg(lon), avg(lat), count(*)
    FROM charging_sites JOIN staged_sites USING (locality, state)
    GROUP BY id
)
SELECT site_id, reason, method, new_lon AS lon, new_lat AS lat, witnesses
FROM site_outliers LEFT JOIN proposals USING (site_id)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY preference) = 1
