WITH compared AS (
    SELECT
        sku, lot, category,
        coalesce(max(in_flagged_depot), 0) AS in_flagged_depot, coalesce(max(is_po_lot), 0) AS is_po_lot,
        sum(r.qty_wms) AS qty_wms,
        sum(if(depot = '100', qty_erp, 0)) AS stock_100, sum(if(depot = '150', qty_erp, 0)) AS stock_150,
        sum(if(depot = '200', qty_erp, 0)) AS stock_200, sum(if(depot = '400', qty_erp, 0)) AS stock_400,
        coalesce(sum(qty_erp), 0) AS stock_total
    FROM (
        SELECT * FROM wms_rows
        UNION ALL BY NAME SELECT * FROM flagged_erp_lines WHERE depot IN ('100', '150', '200', '400')
    ) r
    GROUP BY sku, lot, category
    HAVING count(r.qty_wms) > 0
), flagged_depot_first AS (
    SELECT
        *, qty_wms - stock_total AS gap, greatest(-gap, 0) AS surplus,
        CASE WHEN category IN ('STOCK', 'NDISP') AND in_flagged_depot = 1
             THEN least(surplus, greatest(stock_400, 0)) END AS from_400,
        CASE WHEN category IN ('STOCK', 'NDISP')
             THEN least(surplus - coalesce(from_400, 0), greatest(stock_100, 0) + greatest(stock_150, 0))
        END AS from_others
    FROM compared
), regulated AS (
    SELECT
        *,
        from_400 AS withdraw_400,
        CASE WHEN from_others IS NULL THEN NULL
             WHEN is_po_lot = 1 THEN least(from_others, greatest(stock_150, 0))
             ELSE from_others - least(from_others, greatest(stock_100, 0)) END AS withdraw_150,
        from_others - withdraw_150 AS withdraw_100,
        CASE WHEN category IN ('DES', 'DEF') THEN least(surplus, greatest(stock_200, 0)) END AS withdraw_200,
        coalesce(from_others, 0) + coalesce(from_400, 0) + coalesce(withdraw_200, 0) AS withdraw_total
    FROM flagged_depot_first
)
SELECT
    sku, lot, category, in_flagged_depot, is_po_lot,
    COLUMNS('^(qty_.*|stock_.*|gap|surplus|withdraw_.*)$')::DOUBLE
FROM regulated
