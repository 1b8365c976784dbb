SELECT * EXCLUDE (file_no)
FROM monthly_measures_after_each_file
WHERE file_no = (SELECT max(file_no) FROM monthly_files)
