SELECT
    snapshot_date, sku_erp, sku, lot, depot, category, qty_erp::DOUBLE AS qty_erp,
    if(lot IS NULL, 'NO_MATCH_NO_LOT', 'NO_MATCH_WITH_LOT') AS residual_reason
FROM archived_erp_lines e
ANTI JOIN archived_wms_rows w
    ON w.snapshot_date = e.snapshot_date
    AND w.sku = e.sku AND w.lot IS NOT DISTINCT FROM e.lot AND w.category = e.category
WHERE snapshot_date IN (SELECT snapshot_date FROM wms_snapshot)
