SELECT DISTINCT md5(lga_code || '|1900-01-01 00:00:00') AS lga_dim_id, lga_code, lga_name,
    TIMESTAMP '1900-01-01' AS valid_from, NULL::TIMESTAMP AS valid_to
FROM suburb_bridge
