-- Each record of each delivered file, the header being record 0, with what is wrong with it.
WITH lines AS (
    SELECT delivery_id, line, string_agg(ch, '' ORDER BY place) AS record_text,
        (count_if(ends_cell) + 1)::INTEGER AS width, arg_max(inside, place) AS left_open,
        max(commas) - count_if(ends_cell) AS commas_before,
        row_number() OVER (PARTITION BY delivery_id ORDER BY line) - 1 AS record_no
    FROM csv_characters
    GROUP BY delivery_id, line
), measured AS (
    SELECT lines.*,
        CASE kind WHEN 'listings' THEN 22 WHEN 'lga_suburbs' THEN 2
            ELSE first_value(width) OVER (PARTITION BY delivery_id ORDER BY line) END AS expected_cells,
        if(kind = 'lga_suburbs', least(width, 2), width) AS found_cells
    FROM lines
    JOIN landing_files USING (delivery_id)
)
SELECT *,
    CASE WHEN record_no = 0 THEN NULL
         WHEN left_open THEN 'unclosed_quote'
         WHEN found_cells < expected_cells THEN 'too_few_cells'
         WHEN found_cells > expected_cells THEN 'too_many_cells' END AS reason
FROM measured
