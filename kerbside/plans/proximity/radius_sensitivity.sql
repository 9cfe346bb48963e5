-- uses: staged_sites, map_distances
SELECT radius_m, kind AS category, count(site_id) AS pairs, count(DISTINCT site_id) AS covered_sites,
       count(DISTINCT type || poi_id) AS reached_pois,
       count(DISTINCT site_id) / (SELECT nullif(count(*), 0) FROM staged_sites) AS coverage
FROM unnest([50, 100, 200, 300, 500]) radii(radius_m)
JOIN unnest(['fast_food', 'fuel', 'supermarket', 'any']) kinds(kind) ON true
LEFT JOIN (FROM map_distances WHERE distance_m <= 500) d ON distance_m <= radius_m AND kind IN (d.category, 'any')
GROUP BY radius_m, kind
