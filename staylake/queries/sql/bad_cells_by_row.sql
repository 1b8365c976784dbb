-- Every read row with the list of its cells on which a strict cast would stop.
SELECT *, [cell FOR cell IN [
    {column_name: 'listing_id', raw_value: raw.listing_id,
        bad: listing_id IS NULL AND trim(raw.listing_id, ' ') <> ''},
    {column_name: 'host_id', raw_value: raw.host_id,
        bad: host_id IS NULL AND trim(raw.host_id, ' ') <> ''},
    {column_name: 'accommodates', raw_value: raw.accommodates,
        bad: accommodates IS NULL AND raw.accommodates <> 'NaN'},
    {column_name: 'availability_30', raw_value: raw.availability_30,
        bad: availability_30 IS NULL AND raw.availability_30 <> 'NaN'},
    {column_name: 'number_of_reviews', raw_value: raw.number_of_reviews,
        bad: number_of_reviews IS NULL AND raw.number_of_reviews <> 'NaN'},
    {column_name: 'review_scores_rating', raw_value: raw.review_scores_rating,
        bad: review_scores_rating IS NULL AND raw.review_scores_rating <> 'NaN'},
    {column_name: 'price', raw_value: raw.price, bad: price IS NULL AND price_text <> ''},
    {column_name: 'scraped_date', raw_value: raw.scraped_date,
        bad: scraped_date IS NULL AND scraped_text IS NOT NULL},
    {column_name: 'host_since', raw_value: raw.host_since,
        bad: host_since IS NULL AND since_text IS NOT NULL}
] IF cell.bad] AS bad_cells
FROM read_cells
