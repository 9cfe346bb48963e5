-- uses: staged_sites, branded_pois, silver_build
WITH considered AS (
    SELECT site_id, operator_id, count(*) OVER (PARTITION BY operator_id) AS operator_sites, count(*) OVER () AS n
    FROM staged_sites
    WHERE operator_id IS NOT NULL
), together AS (
    SELECT operator_id, brand, count(DISTINCT site_id) AS sites, operator_sites, n
    FROM considered JOIN silver_build USING (site_id) JOIN branded_pois USING (category, type, poi_id)
    GROUP BY ALL
)
SELECT operator_id, brand, sites, operator_sites, (sum(sites) OVER (PARTITION BY brand))::BIGINT AS brand_sites,
       (sites / operator_sites) / (sum(sites) OVER (PARTITION BY brand) / n) AS lift
FROM together
