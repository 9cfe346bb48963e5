-- uses: staged_sites, silver_build
SELECT * FROM staged_sites ANTI JOIN silver_build USING (site_id)
