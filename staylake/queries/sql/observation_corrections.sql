-- Compares the cleaned table after each file with that after the file before, cell by cell.
WITH replaced AS (
    SELECT a.listing_id, a.scraped_date, f.file_month AS corrected_in, a.preference AS old, z.preference AS new
    FROM clean_after_each_file AS a
    JOIN clean_after_each_file AS z ON z.file_no = a.file_no + 1 AND z.listing_id = a.listing_id
        AND z.scraped_date IS NOT DISTINCT FROM a.scraped_date AND z.preference <> a.preference
    JOIN monthly_files AS f ON f.file_no = z.file_no
), variants AS (
    SELECT listing_id, scraped_date, preference, min(file_month) AS reported_in,
        any_value([scrape_id, host_id::VARCHAR, host_name, host_since::VARCHAR, host_is_superhost::VARCHAR,
            host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates::VARCHAR,
            price::VARCHAR, has_availability::VARCHAR, availability_30::VARCHAR, number_of_reviews::VARCHAR,
            review_scores_rating::VARCHAR]) AS cells
    FROM typed_rows
    GROUP BY ALL
)
SELECT r.listing_id, r.scraped_date, a.reported_in, corrected_in,
    array_to_string([name FOR name, i IN ['scrape_id', 'host_id', 'host_name', 'host_since',
        'host_is_superhost', 'host_neighbourhood', 'listing_neighbourhood', 'property_type', 'room_type',
        'accommodates', 'price', 'has_availability', 'availability_30', 'number_of_reviews',
        'review_scores_rating'] IF a.cells[i] IS DISTINCT FROM z.cells[i]], ',') AS changed_columns
FROM replaced AS r
JOIN variants AS a
    ON a.listing_id = r.listing_id AND a.scraped_date IS NOT DISTINCT FROM r.scraped_date AND a.preference = old
JOIN variants AS z
    ON z.listing_id = r.listing_id AND z.scraped_date IS NOT DISTINCT FROM r.scraped_date AND z.preference = new
