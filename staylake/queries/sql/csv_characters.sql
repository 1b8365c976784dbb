-- Each character of each delivered file, with what it does given the quotes before it.
WITH texts AS (
    SELECT delivery_id, string_split(regexp_replace(content, '^\x{FEFF}', ''), '') AS characters
    FROM landing_files
), numbered AS (
    SELECT delivery_id, unnest(characters) AS ch, generate_subscripts(characters, 1) AS place FROM texts
), quoted AS (
    SELECT *, count_if(ch = '"') OVER so_far % 2 = 1 AS inside,
        lag(ch, 1, '') OVER so_far AS previous, lead(ch, 1, '') OVER so_far AS upcoming
    FROM numbered
    WHERE ch <> ''
    WINDOW so_far AS (PARTITION BY delivery_id ORDER BY place)
)
SELECT delivery_id, place, ch, inside,
    ch = ',' AND NOT inside AS ends_cell,
    ch <> '"' OR (inside AND previous = '"') AS is_text,
    count_if(ch = chr(10) AND NOT inside) OVER so_far AS line,
    count_if(ch = ',' AND NOT inside) OVER so_far AS commas
FROM quoted
WINDOW so_far AS (PARTITION BY delivery_id ORDER BY place)
QUALIFY inside OR NOT (ch = chr(10) OR (ch = chr(13) AND upcoming = chr(10)))
