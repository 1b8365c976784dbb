SELECT * EXCLUDE (file_no), lead(valid_from) OVER (PARTITION BY property_nk ORDER BY file_no) AS valid_to
FROM property_versions
