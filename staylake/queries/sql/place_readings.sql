-- Every place in any typed row, with each combination of an area and a suburb of that name.
WITH places AS (
    SELECT DISTINCT unnest([listing_neighbourhood, host_neighbourhood]) AS place FROM typed_rows
), keyed AS (
    SELECT place, upper(regexp_replace(place, '[[:space:]]+', ' ', 'g')) AS name
    FROM places
    WHERE place IS NOT NULL
), names AS (
    SELECT lga_code,
        upper(regexp_replace(trim(COLUMNS('_name$'), ' '), '[[:space:]]+', ' ', 'g'))
    FROM suburb_bridge
)
SELECT place, a.lga_code AS direct_code, s.lga_code AS suburb_code,
    coalesce(a.lga_code, s.lga_code) AS lga_code
FROM keyed
LEFT JOIN (SELECT DISTINCT lga_code, lga_name FROM names) AS a ON a.lga_name = name
LEFT JOIN (SELECT DISTINCT lga_code, suburb_name FROM names) AS s ON s.suburb_name = name
