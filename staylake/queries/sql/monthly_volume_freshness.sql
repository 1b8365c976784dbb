WITH files AS (
    SELECT source_file, file_month, count(*) AS row_count,
        count(*) FILTER (scraped_date BETWEEN file_month AND last_day(file_month)) AS on_time_rows,
        count(*) FILTER (scraped_date < file_month) AS late_rows,
        count(*) FILTER (scraped_date > last_day(file_month)) AS early_rows,
        count(*) FILTER (scraped_date IS NULL) AS undated_rows,
        min(scraped_date) AS oldest_date, max(scraped_date) AS newest_date
    FROM read_cells
    WHERE is_monthly
    GROUP BY ALL
)
SELECT *,
    (round(10000 * (row_count - lag(row_count) OVER months) / lag(row_count) OVER months) / 100)::DECIMAL(18, 2)
        AS pct_change_rows,
    coalesce(date_diff('month', lag(file_month) OVER months, file_month) - 1, 0)::INTEGER AS months_missing
FROM files
WINDOW months AS (ORDER BY file_month)
