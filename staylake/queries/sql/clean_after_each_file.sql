-- The whole cleaned table, once for each monthly file, as it stood just after that file.
SELECT f.file_no, t.*
FROM monthly_files AS f
JOIN typed_rows AS t ON t.file_month <= f.file_month
QUALIFY row_number() OVER (PARTITION BY file_no, listing_id, scraped_date ORDER BY preference) = 1
