WITH headers AS (
    SELECT delivery_id, feed_id, arrived_at, header_cells,
        string_agg(column_name, ',' ORDER BY position) AS names
    FROM accepted_files
    JOIN csv_header_names USING (delivery_id)
    WHERE kind IN ('census', 'lga_codes')
    GROUP BY ALL
), actions AS (
    SELECT *, CASE header_cells = lag(header_cells) OVER (PARTITION BY feed_id ORDER BY arrived_at, delivery_id)
        WHEN true THEN 'keep' WHEN false THEN 'rebuild' ELSE 'create' END AS action
    FROM headers
)
SELECT delivery_id, feed_id, action,
    last_value(if(action = 'keep', NULL, names) IGNORE NULLS)
        OVER (PARTITION BY feed_id ORDER BY arrived_at, delivery_id) AS table_columns,
    names <> table_columns AS names_differ
FROM actions
