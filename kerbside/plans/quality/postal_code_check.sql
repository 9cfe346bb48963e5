-- uses: staged_sites, silver_build, kept_copies
WITH ballots AS (
    SELECT site_id, tags['addr:postcode'] AS code, count(*) AS n
    FROM silver_build JOIN kept_copies USING (category, type, poi_id)
    WHERE regexp_full_match(tags['addr:postcode'], '\d{5}')
    GROUP BY ALL
)
SELECT site_id, postal_code, code AS suggested_code, n AS votes,
       (sum(n) OVER (PARTITION BY site_id))::BIGINT AS total_votes,
       CASE WHEN postal_code IS NULL THEN 'missing' WHEN postal_code = code THEN 'match' ELSE 'mismatch' END AS verdict
FROM ballots JOIN staged_sites USING (site_id)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY n DESC, code) = 1
