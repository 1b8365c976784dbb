-- The number that each official area code's digits form.
SELECT lga_code, TRY_CAST(regexp_replace(lga_code, '\D', '', 'g') AS HUGEINT) AS area
FROM lga_codes
