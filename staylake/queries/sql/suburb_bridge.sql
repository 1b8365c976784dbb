SELECT c.lga_code, c.lga_name, s.suburb_name
FROM lga_codes AS c
JOIN lga_suburbs AS s
    ON upper(regexp_replace(trim(c.lga_name, ' '), '[[:space:]]+', ' ', 'g'))
     = upper(regexp_replace(trim(s.lga_name, ' '), '[[:space:]]+', ' ', 'g'))
