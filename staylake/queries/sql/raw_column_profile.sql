SELECT source_file, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (regexp_full_match(cell, ' *NaN *')) AS marker_count,
    count(*) FILTER ((cell LIKE ' %' OR cell LIKE '% ') AND NOT regexp_full_match(cell, ' *')) AS padded_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
FROM listing_extracts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
GROUP BY ALL
