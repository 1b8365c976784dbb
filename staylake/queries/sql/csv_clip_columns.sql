SELECT delivery_id, record_no, first_cell AS lga_name, second_cell AS suburb_name
FROM two_column_records
WHERE kind = 'lga_suburbs'
