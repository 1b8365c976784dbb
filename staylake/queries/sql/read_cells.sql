-- Every raw listing row, as `raw`, beside the typed reading of its cells.
WITH parts AS (
    SELECT e AS raw,
        regexp_extract(scraped_date, '^(\d\d?)/(\d\d?)/(\d{4}|\d\d)', ['d', 'm', 'y']) AS s,
        regexp_extract(host_since, '^(\d\d?)/(\d\d?)/(\d{4}|\d\d)', ['d', 'm', 'y']) AS h
    FROM listing_extracts AS e
), texts AS (
    SELECT raw,
        regexp_replace(raw.price, '[^0-9.]', '', 'g') AS price_text,
        CASE WHEN regexp_matches(raw.scraped_date, '^\d{4}-\d\d-\d\d') THEN raw.scraped_date[:10]
             WHEN s.y <> '' THEN lpad(s.y, 4, '20') || '-' || s.m || '-' || s.d END AS scraped_text,
        CASE WHEN regexp_matches(raw.host_since, '^\d{4}-\d\d-\d\d') THEN raw.host_since[:10]
             WHEN h.y <> '' THEN lpad(h.y, 4, '20') || '-' || h.m || '-' || h.d END AS since_text,
        [regexp_extract(cell, '^ *([+-]?\d+) *$', 1) FOR cell IN [
            raw.listing_id, raw.host_id, raw.accommodates,
            raw.availability_30, raw.number_of_reviews, raw.review_scores_rating]] AS digits
    FROM parts
)
SELECT raw, price_text, scraped_text, since_text,
    raw.source_file,
    regexp_full_match(raw.source_file, '(0[1-9]|1[0-2])_\d{4}\.csv') AS is_monthly,
    TRY_CAST(raw.source_file[4:7] || '-' || raw.source_file[:2] || '-01' AS DATE) AS file_month,
    TRY_CAST(digits[1] AS BIGINT) AS listing_id,
    nullif(trim(raw.scrape_id, ' '), '') AS scrape_id,
    CASE WHEN scraped_text NOT LIKE '0000%' THEN TRY_CAST(scraped_text AS DATE) END AS scraped_date,
    TRY_CAST(digits[2] AS BIGINT) AS host_id,
    nullif(trim(raw.host_name, ' '), 'NaN') AS host_name,
    CASE WHEN since_text NOT LIKE '0000%' THEN TRY_CAST(since_text AS DATE) END AS host_since,
    coalesce(raw.host_is_superhost IN ('t', 'T'), false) AS host_is_superhost,
    nullif(trim(raw.host_neighbourhood, ' '), 'NaN') AS host_neighbourhood,
    nullif(trim(raw.listing_neighbourhood, ' '), 'NaN') AS listing_neighbourhood,
    nullif(trim(raw.property_type, ' '), 'NaN') AS property_type,
    nullif(trim(raw.room_type, ' '), 'NaN') AS room_type,
    TRY_CAST(digits[3] AS INTEGER) AS accommodates,
    CASE WHEN regexp_matches(price_text, '\d') THEN TRY_CAST(price_text AS DECIMAL(10, 2)) END AS price,
    coalesce(raw.has_availability IN ('t', 'T'), false) AS has_availability,
    TRY_CAST(digits[4] AS INTEGER) AS availability_30,
    TRY_CAST(digits[5] AS INTEGER) AS number_of_reviews,
    TRY_CAST(digits[6] AS INTEGER) AS review_scores_rating
FROM texts
