WITH releases AS (
    SELECT feed_id, delivery_id, arrived_at,
        row_number() OVER (PARTITION BY feed_id ORDER BY arrived_at, delivery_id) AS release_no
    FROM accepted_files
    WHERE kind = 'lga_codes' AND header_cells = 2
), listed AS (
    SELECT feed_id, first_cell AS lga_code, release_no, delivery_id, min(second_cell) AS lga_name,
        release_no - row_number() OVER (PARTITION BY feed_id, first_cell ORDER BY release_no) AS spell
    FROM releases
    JOIN two_column_records USING (delivery_id)
    WHERE first_cell IS NOT NULL
    GROUP BY 1, 2, 3, 4
), spells AS (
    SELECT feed_id, lga_code, first(delivery_id ORDER BY release_no) AS opened_by,
        first(lga_name ORDER BY release_no) AS lga_name, max(release_no) + 1 AS release_no
    FROM listed
    GROUP BY feed_id, lga_code, spell
)
SELECT feed_id, lga_code, opened_by, lga_name, TIMESTAMP '1900-01-01' AS valid_from, arrived_at AS valid_to
FROM spells
LEFT JOIN releases USING (feed_id, release_no)
