-- The characters that are stripped from codes, and the texts that stand for "no value".
SELECT
    (SELECT string_agg(chr(point::INT), '') FROM range(12289) AS points(point)
     WHERE point BETWEEN 9 AND 13 OR point BETWEEN 28 AND 32 OR point BETWEEN 8192 AND 8202
        OR point IN (133, 160, 5760, 8232, 8233, 8239, 8287, 12288)) AS blanks,
    ['', 'None', 'nan', 'NaN', 'N/A'] AS placeholders
