-- uses: described_elements, kept_copies
SELECT category, type, poi_id, k.lat, k.lon, k.area_id, k.file_pos, max(e.fetched_at) AS last_fetched_at
FROM kept_copies k JOIN described_elements e USING (category, type, poi_id)
GROUP BY ALL
