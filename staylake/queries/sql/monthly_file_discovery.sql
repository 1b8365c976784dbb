WITH latest AS (
    SELECT DISTINCT ON (feed_id, file_name) feed_id, file_name, delivery_id,
        file_name[4:7]::INTEGER AS file_year, file_name[:2]::INTEGER AS file_month, arrived_at
    FROM landing_files
    WHERE kind = 'listings' AND regexp_full_match(file_name, '\d\d_\d{4}\.csv') AND file_name <> '05_2020.csv'
    ORDER BY arrived_at DESC, delivery_id DESC
)
SELECT * EXCLUDE (arrived_at),
    row_number() OVER (PARTITION BY feed_id ORDER BY file_year, file_month)::INTEGER AS load_order,
    file_name[:7] || strftime(arrived_at, '_%Y%m%d-%H%M%S.csv') AS archive_name
FROM latest
