SELECT
    w.sku, w.lot, w.quality, e.item_type, w.category,
    w.qty_wms - coalesce(e.stock_100 + e.stock_150 + e.stock_200 + e.stock_400, 0) AS gap,
    CASE WHEN w.category IN ('STOCK', 'NDISP') AND e.item_type = 'A01'
         THEN least(gap, e.stock_100) END AS withdraw_100,
    gap - withdraw_100 AS withdraw_150,
    CASE WHEN w.category IN ('STOCK', 'NDISP') AND e.item_type = 'A06'
         THEN least(gap, e.stock_400) END AS withdraw_400,
    CASE WHEN w.category IN ('DES', 'DEF') THEN least(gap, coalesce(e.stock_200, 0)) END AS withdraw_200,
    coalesce(withdraw_100 + withdraw_150, withdraw_400, withdraw_200, 0) AS withdraw_total
FROM wms_flow_rows w
LEFT JOIN erp_depot_stocks e
    ON e.sku = w.sku AND e.lot IS NOT DISTINCT FROM w.lot AND e.category = w.category AND e.is_regulated
