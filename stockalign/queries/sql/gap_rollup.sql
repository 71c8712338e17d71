SELECT
    category, lot_mode, count(*) AS key_count, count(DISTINCT sku) AS sku_count,
    avg((gap = 0)::INT) AS accuracy,
    coalesce(sum(qty_wms), 0)::DOUBLE AS qty_wms, coalesce(sum(qty_erp), 0)::DOUBLE AS qty_erp,
    coalesce(sum(-gap) FILTER (gap < 0), 0)::DOUBLE AS surplus,
    coalesce(sum(gap) FILTER (gap > 0), 0)::DOUBLE AS shortage
FROM (SELECT *, if(lot IS NULL, 'no_lot', 'with_lot') AS lot_mode FROM comparison)
GROUP BY CUBE (category, lot_mode)
