WITH cleaned AS (
    SELECT delivery_id, position, coalesce(value, '') AS raw_name,
        array_to_string(regexp_extract_all(lower(raw_name), '[a-z0-9]+'), '_') AS words,
        CASE WHEN words >= 'a' THEN words WHEN words >= '0' THEN 'c_' || words ELSE 'col' END AS name
    FROM csv_cells
    WHERE record_no = 0
)
SELECT delivery_id, position, raw_name,
    if(position = min(position) OVER (PARTITION BY delivery_id, name), name, name || '__' || position)
        AS column_name
FROM cleaned
