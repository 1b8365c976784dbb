WITH records AS (
    SELECT delivery_id, record_no, list(value ORDER BY position) AS c
    FROM csv_cells
    JOIN accepted_files USING (delivery_id)
    WHERE record_no > 0 AND kind = 'listings' AND regexp_full_match(file_name, '(0[1-9]|1[0-2])_\d{4}\.csv')
    GROUP BY ALL
)
SELECT delivery_id, record_no, c[1] AS listing_id, c[2] AS scrape_id, c[3] AS scraped_date,
    c[4] AS host_id, c[5] AS host_name, c[6] AS host_since, c[7] AS host_is_superhost,
    c[8] AS host_neighbourhood, c[9] AS listing_neighbourhood, c[10] AS property_type,
    c[11] AS room_type, c[12] AS accommodates, c[13] AS price, c[14] AS has_availability,
    c[15] AS availability_30, c[16] AS number_of_reviews, c[17] AS review_scores_rating,
    c[18] AS review_scores_accuracy, c[19] AS review_scores_cleanliness, c[20] AS review_scores_checkin,
    c[21] AS review_scores_communication, c[22] AS review_scores_value
FROM records
