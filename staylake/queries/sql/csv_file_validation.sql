SELECT delivery_id, coalesce(max(width) FILTER (record_no = 0), 0) AS header_cells,
    count(*) FILTER (record_no > 0) AS data_records, count(reason) AS bad_records,
    CASE WHEN header_cells = 0 THEN 'empty' WHEN bad_records > 0 THEN 'rejected' ELSE 'accepted' END AS status
FROM landing_files
LEFT JOIN csv_records USING (delivery_id)
GROUP BY delivery_id
