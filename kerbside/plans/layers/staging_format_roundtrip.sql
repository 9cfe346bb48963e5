-- uses: staged_sites
SELECT unnest(['csv', 'parquet']) AS file_format, * FROM staged_sites
