-- uses: gold_enriched_sites
SELECT * FROM gold_enriched_sites ORDER BY ALL NULLS FIRST LIMIT 5
