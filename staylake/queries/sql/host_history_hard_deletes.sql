-- Walks through the files one by one, carrying the open versions along.
WITH RECURSIVE cleaned AS (
    SELECT DISTINCT ON (source_file, listing_id, scraped_date) * FROM typed_rows ORDER BY preference
), seen AS (
    SELECT DISTINCT ON (file_no, host_id) file_no, host_id, source_file AS opened_by,
        host_name, host_since, host_is_superhost, host_neighbourhood, updated_at AS valid_from
    FROM cleaned
    JOIN monthly_files USING (source_file)
    WHERE host_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, listing_id DESC
), open_versions AS (
    SELECT host_id, file_no, file_no AS opened_in, valid_from
    FROM seen AS s
    WHERE NOT EXISTS (FROM seen AS e WHERE e.host_id = s.host_id AND e.file_no = s.file_no - 1)
    UNION ALL
    SELECT s.host_id, s.file_no, if(s.valid_from > o.valid_from, s.file_no, o.opened_in),
        greatest(s.valid_from, o.valid_from)
    FROM open_versions AS o
    JOIN seen AS s ON s.host_id = o.host_id AND s.file_no = o.file_no + 1
), spans AS (
    SELECT host_id, opened_in, max(file_no) + 1 AS closed_in FROM open_versions GROUP BY ALL
)
SELECT s.* EXCLUDE (file_no),
    coalesce(successor.valid_from, closing.file_month + INTERVAL 1 MONTH) AS valid_to,
    CASE WHEN successor.file_no IS NOT NULL THEN 'replaced'
         WHEN closing.file_no IS NOT NULL THEN 'deleted' END AS end_reason
FROM spans
JOIN seen AS s ON s.host_id = spans.host_id AND s.file_no = opened_in
LEFT JOIN seen AS successor ON successor.host_id = spans.host_id AND successor.file_no = closed_in
LEFT JOIN monthly_files AS closing ON closing.file_no = closed_in
