-- The built-in edit distance counts bytes, so a single edit is spelled out in code points.
SELECT
    e.sku, e.lot, e.category, e.qty_erp::DOUBLE AS qty_erp, count(*) AS candidate_count,
    first(w.lot ORDER BY abs(w.qty_wms - e.qty_erp), w.lot) AS wms_lot,
    first(w.qty_wms ORDER BY abs(w.qty_wms - e.qty_erp), w.lot)::DOUBLE AS qty_wms
FROM comparison e JOIN comparison w ON w.sku = e.sku AND w.category = e.category
WHERE e.status = 'ERP_ONLY' AND w.status = 'WMS_ONLY' AND abs(length(e.lot) - length(w.lot)) <= 1
    AND list_bool_or([
        left(e.lot, i) = left(w.lot, i) AND (
            substr(e.lot, i + 2) = substr(w.lot, i + 2)
            OR substr(e.lot, i + 1) = substr(w.lot, i + 2)
            OR substr(e.lot, i + 2) = substr(w.lot, i + 1)
        )
        FOR i IN range(length(e.lot) + 1)
    ])
GROUP BY e.sku, e.lot, e.category, e.qty_erp
