SELECT * EXCLUDE (file_no), lead(valid_from) OVER (PARTITION BY neigh_nk ORDER BY file_no) AS valid_to
FROM neighbourhood_versions
