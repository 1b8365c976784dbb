SELECT * EXCLUDE (file_no), lead(valid_from) OVER (PARTITION BY host_id ORDER BY file_no) AS valid_to
FROM host_versions
