SELECT listing_id, scraped_date, count(*) AS row_count, max(preference) AS variant_count,
    count(DISTINCT source_file) AS file_count, count(DISTINCT host_id) AS host_count,
    max(scrape_id) FILTER (preference = 1) AS kept_scrape_id
FROM typed_rows
GROUP BY ALL
HAVING count(*) > 1
