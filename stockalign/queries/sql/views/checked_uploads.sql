WITH split AS (
    SELECT *, regexp_extract(
        raw_line || ',', '^' || repeat('("(?:[^"]|"")*"|[^",]*),', 9) || '$',
        ['cono', 'whlo', 'itno', 'whsl', 'bano', 'stqi', 'stag']
    ) AS written,
    regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){9}') AS is_well_formed
    FROM erp_upload CROSS JOIN cleaning
), unquoted AS (
    SELECT *, [
        trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), blanks)
        FOR field IN [
            written.cono, written.whlo, written.itno, written.whsl, written.bano, written.stqi, written.stag
        ]
    ] AS f
    FROM split
)
SELECT
    line_id, file_name, uploaded_at,
    CASE WHEN raw_line IS NULL OR trim(raw_line, blanks) = '' THEN 'BLANK'
         WHEN NOT is_well_formed THEN 'MALFORMED'
         WHEN f[1] = 'CONO' THEN 'HEADER'
         WHEN f[1] <> '100' OR f[7] <> '2' THEN 'BAD_CONSTANT'
         WHEN '' IN (f[2], f[3], f[4]) THEN 'MISSING_CODE'
         WHEN NOT regexp_full_match(f[6], '[0-9]{1,12}') THEN 'BAD_QUANTITY'
         ELSE 'VALID' END AS status,
    CASE WHEN status = 'VALID' THEN f[2] END AS depot,
    CASE WHEN status = 'VALID' THEN f[3] END AS item,
    CASE WHEN status = 'VALID' THEN f[4] END AS loc,
    CASE WHEN status = 'VALID' AND f[5] NOT IN placeholders THEN f[5] END AS lot,
    CASE WHEN status = 'VALID' THEN try_cast(f[6] AS BIGINT) END AS units
FROM unquoted
