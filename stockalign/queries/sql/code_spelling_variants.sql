WITH uses AS (
    SELECT unnest(['sku', 'lot']) AS field, unnest([sku, lot]) AS spelling, true AS in_erp FROM erp_lines
    UNION ALL SELECT unnest(['sku', 'lot']), unnest([sku, lot]), false FROM wms_rows
), spellings AS (
    SELECT
        field, spelling,
        replace(upper(regexp_replace(spelling, '[^A-Za-z0-9]', '', 'g')), 'O', '0') AS skeleton,
        count(*) FILTER (in_erp) AS erp_rows, count(*) FILTER (NOT in_erp) AS wms_rows
    FROM uses GROUP BY field, spelling
)
SELECT
    field, spelling, skeleton,
    first(spelling) OVER (PARTITION BY field, skeleton ORDER BY erp_rows + wms_rows DESC, spelling) AS preferred,
    erp_rows, wms_rows
FROM spellings
WHERE skeleton <> ''
QUALIFY count(*) OVER (PARTITION BY field, skeleton) > 1
