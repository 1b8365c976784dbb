-- Each cell of each record. A cell without any character, not even a quote, is null.
WITH positions AS (
    SELECT delivery_id, line, record_no, commas_before, unnest(range(1, width + 1))::INTEGER AS position
    FROM csv_records
), texts AS (
    SELECT delivery_id, line, commas, string_agg(if(is_text, ch, ''), '' ORDER BY place) AS value
    FROM csv_characters
    WHERE NOT ends_cell
    GROUP BY ALL
)
SELECT p.delivery_id, record_no, position, value
FROM positions AS p
LEFT JOIN texts AS t
    ON t.delivery_id = p.delivery_id AND t.line = p.line AND t.commas = commas_before + position - 1
