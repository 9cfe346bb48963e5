WITH cells AS (
    FROM charging_sites UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), tallies AS (
    SELECT column_name, cell, count(*) AS n FROM cells GROUP BY column_name, cell
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_values,
       coalesce(sum(n) FILTER (regexp_full_match(cell, ' *')), 0)::BIGINT AS blank_values,
       count(cell) AS distinct_values, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE charging_sites)) LEFT JOIN tallies USING (column_name)
GROUP BY column_name
