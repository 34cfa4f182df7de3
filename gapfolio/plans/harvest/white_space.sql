-- All Unicode white space as one text, for trim(text, (FROM white_space)).
SELECT string_agg(chr(code::INT), '') FROM range(9, 12289) AS codes(code)
WHERE code <= 13 OR code = 133 OR regexp_matches(chr(code::INT), '\p{Z}')
