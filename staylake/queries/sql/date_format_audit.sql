WITH cells (column_name, raw_value, year_first, parsed_date) AS (
    SELECT 'scraped_date', raw.scraped_date, scraped_text, scraped_date FROM read_cells
    UNION ALL
    SELECT 'host_since', raw.host_since, since_text, host_since FROM read_cells
)
SELECT column_name, raw_value,
    CASE year_first = raw_value[:10] WHEN true THEN 'iso' WHEN false THEN 'day_first' ELSE 'other' END AS format,
    parsed_date, count(*) AS row_count
FROM cells
GROUP BY ALL
