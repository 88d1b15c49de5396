-- Length of each line in UTF-16 code units.
SELECT line_id, CAST(length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS len FROM word_lines
