SELECT raw.price AS raw_price, price,
    CASE WHEN coalesce(price_text, '') = '' THEN 'missing' WHEN price IS NULL THEN 'invalid' ELSE 'ok' END AS status,
    count(*) AS row_count
FROM read_cells
GROUP BY ALL
