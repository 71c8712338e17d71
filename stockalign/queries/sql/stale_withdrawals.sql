WITH stock_now AS (
    SELECT
        coalesce(trim(m.item, blanks), 'None') AS ITNO,
        coalesce(trim(m.depot, blanks), 'None') AS WHLO,
        coalesce(trim(m.loc, blanks), 'None') AS WHSL,
        CASE WHEN trim(m.lot, blanks) NOT IN placeholders THEN trim(m.lot, blanks) ELSE '' END AS BANO,
        sum(m.qty) AS qty_left
    FROM merged_erp_positions m CROSS JOIN cleaning
    GROUP BY ALL
)
SELECT
    item, depot, loc, lot, sum(STQI)::BIGINT AS withdrawn, qty::DOUBLE AS qty_then, qty_left::DOUBLE AS qty_now,
    CASE WHEN qty_left IS NULL THEN 'GONE' WHEN qty_left < withdrawn THEN 'OVERDRAWN' ELSE 'CHANGED' END AS status
FROM records
LEFT JOIN stock_now USING (ITNO, WHLO, WHSL, BANO)
JOIN stock_book ON ITNO = item AND WHLO = depot AND WHSL = loc AND BANO = coalesce(lot, '')
WHERE STQI > 0 AND qty_left IS DISTINCT FROM qty
GROUP BY item, depot, loc, lot, qty, qty_left
