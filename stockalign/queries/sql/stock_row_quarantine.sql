WITH checked AS (
    SELECT 'erp' AS source, item AS code, depot AS place, loc AS grade, lot, qty,
           EXISTS (SELECT 1 FROM erp_item i WHERE i.item = l.item) AS is_known
    FROM erp_location l
    UNION ALL
    SELECT 'wms', sku, site, quality, lot, qty, true FROM wms_units_on_hand
)
SELECT
    source, code, place, grade, lot, qty::DOUBLE AS qty,
    CASE WHEN code IS NULL OR trim(code, blanks) IN placeholders THEN 'NO_CODE'
         WHEN place IS NULL OR trim(place, blanks) IN placeholders THEN 'NO_PLACE'
         WHEN grade IS NULL OR trim(grade, blanks) IN placeholders THEN 'NO_GRADE'
         WHEN qty IS NULL THEN 'NO_QTY'
         WHEN qty < 0 THEN 'NEGATIVE_QTY'
         WHEN NOT is_known THEN 'UNKNOWN_ITEM' END AS reason
FROM checked CROSS JOIN cleaning
WHERE reason IS NOT NULL
