-- The first two cells of the data records of accepted files, with empty cells as null.
SELECT delivery_id, kind, record_no,
    nullif(max(value) FILTER (position = 1), '') AS first_cell,
    nullif(max(value) FILTER (position = 2), '') AS second_cell
FROM csv_cells
JOIN accepted_files USING (delivery_id)
WHERE record_no > 0
GROUP BY ALL
