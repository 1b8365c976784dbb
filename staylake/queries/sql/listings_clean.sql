SELECT DISTINCT * EXCLUDE (source_file, file_month, preference)
FROM typed_rows
WHERE preference = 1
