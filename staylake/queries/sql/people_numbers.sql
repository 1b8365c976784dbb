-- The census head counts for persons, as numbers.
SELECT lga_code_2016, TRY_CAST(regexp_replace(lga_code_2016, '\D', '', 'g') AS HUGEINT) AS area,
    TRY_CAST(regexp_extract(COLUMNS('_p$'), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)
FROM census_people
