SELECT source_file, is_monthly, count(*) AS row_count,
    count(*) - count(listing_id) AS no_listing_rows, count(*) - count(host_id) AS no_host_rows,
    count(*) - count(scraped_date) AS undated_rows, count(*) - count(price) AS no_price_rows,
    count(*) FILTER (len(bad_cells) > 0) AS bad_cell_rows
FROM bad_cells_by_row
GROUP BY ALL
