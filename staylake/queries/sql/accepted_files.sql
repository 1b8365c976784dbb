SELECT * EXCLUDE (content)
FROM landing_files
JOIN csv_file_validation USING (delivery_id)
WHERE status = 'accepted'
