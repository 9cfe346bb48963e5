WITH states AS (
    SELECT id, locality, postal_code, state, operator_id, operator_name, geo_coordinates, 'upsert' AS op
    FROM charging_sites
    UNION ALL BY NAME
    (SELECT * FROM site_changes
     WHERE op IN ('upsert', 'delete')
     QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1)
), contents AS (
    SELECT *, if(op = 'upsert', [locality, postal_code, state, operator_id, operator_name, geo_coordinates], NULL)
               AS fields
    FROM states
), turns AS (
    SELECT * FROM contents
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
SELECT id AS site_id, count(fields) OVER in_time::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to,
       locality, postal_code, state, operator_id, operator_name, geo_coordinates
FROM turns
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
QUALIFY op = 'upsert'
