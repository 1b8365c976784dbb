SELECT v.host_dim_id, v.host_id, v.valid_from,
    row_number() OVER (PARTITION BY v.host_id ORDER BY v.valid_from)::INTEGER AS version_no,
    v.host_dim_id = c.host_dim_id AS is_current, v.host_is_superhost, v.host_neighbourhood,
    p.host_is_superhost AS previous_is_superhost, p.host_neighbourhood AS previous_neighbourhood,
    c.host_is_superhost AS current_is_superhost, c.host_neighbourhood AS current_neighbourhood
FROM dim_host AS v
LEFT JOIN dim_host AS p ON p.host_id = v.host_id AND p.valid_to = v.valid_from
JOIN dim_host AS c ON c.host_id = v.host_id AND c.valid_to IS NULL
