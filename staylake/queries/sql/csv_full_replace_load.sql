WITH latest AS (
    SELECT DISTINCT ON (feed_id) feed_id, delivery_id, string_split(table_columns, ',') AS names
    FROM csv_schema_drift
    JOIN accepted_files USING (delivery_id, feed_id)
    ORDER BY arrived_at DESC, delivery_id DESC
)
SELECT feed_id, record_no, position, delivery_id, names[position] AS column_name, value
FROM latest
JOIN csv_cells USING (delivery_id)
WHERE record_no > 0
