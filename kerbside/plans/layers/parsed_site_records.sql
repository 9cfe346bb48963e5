-- Register rows (null change_id) and register changes, with their coordinates read.
WITH records AS (
    SELECT id, locality, postal_code, state, operator_id, operator_name, geo_coordinates FROM charging_sites
    UNION ALL BY NAME
    SELECT DISTINCT * FROM site_changes
), shapes AS (
    SELECT *,
           regexp_extract_all(geo_coordinates, '[-+.0-9eE]+') AS numbers,
           regexp_full_match(
               regexp_replace(
                   regexp_replace(geo_coordinates, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?', '0', 'g'),
                   '[ \t\n\v\f\r]', '', 'g'),
               '\[0(,0)+\]|\(0(,0)+\)') AS is_readable
    FROM records
), placed AS (
    SELECT *,
           if(is_readable, try_cast(numbers[1] AS DOUBLE), NULL) AS lon,
           if(is_readable, try_cast(numbers[2] AS DOUBLE), NULL) AS lat
    FROM shapes
)
SELECT id AS site_id, nullif(locality, '') AS locality, nullif(postal_code, '') AS postal_code,
       nullif(state, '') AS state, nullif(operator_id, '') AS operator_id,
       nullif(operator_name, '') AS operator_name, lon, lat, geo_coordinates, change_id, op, changed_at,
       coalesce(lat BETWEEN 47.2 AND 55.1 AND lon BETWEEN 5.9 AND 15.0, false) AS is_clean
FROM placed
