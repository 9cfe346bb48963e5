-- Every minute of the week in which each readable opening-hours text says "open".
-- uses: kept_copies
WITH texts AS (
    SELECT DISTINCT hours_text, string_split(replace(hours_text, '–', '-'), ';') AS parts FROM kept_copies
), written AS (
    SELECT hours_text, generate_subscripts(parts, 1) AS place, trim(unnest(parts), ' ') AS part FROM texts
), rules AS (
    SELECT hours_text, place, if(part = '24/7', '00:00-24:00', part) AS clause,
           if(contains(part, ' '), split_part(part, ' ', 1), 'mo-su') AS named
    FROM written
    WHERE part NOT IN ('', 'ph off')
    QUALIFY bool_and(regexp_full_match(
        regexp_replace(regexp_replace(clause, 'mo|tu|we|th|fr|sa|su', 'D', 'g'), '([01]\d|2[0-3]):[0-5]\d', 'T', 'g'),
        '(D(-D)?(,D(-D)?)* )?(off|T-(T|24:00)(,T-(T|24:00))*)')) OVER (PARTITION BY hours_text)
), day_ranges AS (
    SELECT *, strpos('mo tu we th fr sa su', left(item, 2)) // 3 AS first_day,
           strpos('mo tu we th fr sa su', right(item, 2)) // 3 AS last_day
    FROM (SELECT *, unnest(string_split(named, ',')) AS item FROM rules)
), in_force AS (
    SELECT hours_text, (first_day + step) % 7 AS weekday, arg_max(clause, place) AS clause
    FROM day_ranges JOIN range(7) steps(step) ON step <= (last_day - first_day + 7) % 7
    GROUP BY ALL
), spans AS (
    SELECT hours_text, weekday, span[1:2]::INT * 60 + span[4:5]::INT AS opens,
           span[7:8]::INT * 60 + span[10:11]::INT AS closes
    FROM (SELECT *, unnest(regexp_extract_all(clause, '\d\d:\d\d-\d\d:\d\d')) AS span FROM in_force)
)
SELECT DISTINCT hours_text,
       (weekday * 1440 + unnest(range(opens, if(closes > opens, closes, closes + 1440)))) % 10080 AS moment
FROM spans
