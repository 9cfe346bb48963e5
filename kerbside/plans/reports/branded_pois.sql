-- The staged POIs that have a brand, with its unified name.
-- uses: poi_features
SELECT category, type, poi_id, f.brand AS raw_brand, coalesce(n.brand, lower(trim(f.brand, ' '))) AS brand
FROM poi_features f LEFT JOIN brand_names n ON spelling = lower(trim(f.brand, ' '))
WHERE trim(f.brand, ' ') != ''
