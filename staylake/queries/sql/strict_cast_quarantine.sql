SELECT source_file, raw.listing_id AS raw_listing_id, raw.scraped_date AS raw_scraped_date,
    cell.column_name, cell.raw_value
FROM (SELECT source_file, raw, unnest(bad_cells) AS cell FROM bad_cells_by_row WHERE is_monthly)
