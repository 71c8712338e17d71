SELECT
    e.depot, e.category,
    CASE WHEN w.sku IS NULL THEN 'RESIDUAL' WHEN e.depot IN ('100', '150', '400') THEN 'RECONCILED'
         ELSE 'UNREPORTED' END AS outcome,
    count(*) AS line_count, sum(qty_erp)::DOUBLE AS qty_erp
FROM erp_lines e
LEFT JOIN (SELECT DISTINCT sku, lot, category FROM wms_rows) w
    ON w.sku = e.sku AND w.lot IS NOT DISTINCT FROM e.lot AND w.category = e.category
GROUP BY ALL
