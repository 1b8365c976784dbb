SELECT source_file, file_month, count(*) AS row_count, row_number() OVER (ORDER BY file_month) AS file_no
FROM read_cells
WHERE is_monthly
GROUP BY source_file, file_month
