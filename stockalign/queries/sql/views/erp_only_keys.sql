SELECT e.* EXCLUDE (is_reconciled, is_regulated)
FROM erp_depot_stocks e
ANTI JOIN audited_wms_rows w ON w.sku = e.sku AND w.lot IS NOT DISTINCT FROM e.lot AND w.category = e.category
