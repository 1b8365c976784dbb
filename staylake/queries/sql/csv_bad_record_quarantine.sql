SELECT delivery_id, record_no, expected_cells, found_cells, reason, record_text
FROM csv_records
WHERE reason IS NOT NULL
