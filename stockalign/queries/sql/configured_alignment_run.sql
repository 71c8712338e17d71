WITH lines AS (
    SELECT
        * REPLACE (if(category = 'UNMAPPED', 'UNMAPPED_ERP', category) AS category),
        coalesce(lot IN (SELECT po FROM erp_po WHERE erp_po.depot = '150'), false) AS is_po_lot
    FROM ruled_erp_lines
), keyed AS (
    SELECT e.*, w.qty_wms, sum(qty_erp) OVER (PARTITION BY e.sku, e.lot, e.category) - w.qty_wms AS surplus
    FROM lines e
    LEFT JOIN (SELECT sku, lot, category, sum(qty_wms) AS qty_wms FROM wms_rows GROUP BY ALL) w
        ON w.sku = e.sku AND w.lot IS NOT DISTINCT FROM e.lot AND w.category = e.category
), demands AS (
    -- The category rules leave a matched key only lines in depots that its flag rule draws on.
    SELECT sku, lot, category, depot, least(stock, greatest(surplus - (sum(stock) OVER in_turn - stock), 0)) AS demand
    FROM (
        SELECT sku, lot, category, depot, is_po_lot, surplus, greatest(sum(qty_erp), 0) AS stock
        FROM keyed WHERE surplus > 0 GROUP BY ALL
    )
    WINDOW in_turn AS (PARTITION BY sku, lot, category ORDER BY depot <> '400', (depot = '150') <> is_po_lot)
), takes AS (
    SELECT e.depot, e.category, least(qty_erp, demand - (sum(qty_erp) OVER in_turn - qty_erp)) AS take
    FROM demands d
    JOIN lines e ON e.sku = d.sku AND e.lot IS NOT DISTINCT FROM d.lot AND e.category = d.category AND e.depot = d.depot
    WHERE qty_erp > 0
    WINDOW in_turn AS (PARTITION BY e.sku, e.lot, e.category, e.depot ORDER BY qty_erp DESC ROWS UNBOUNDED PRECEDING)
    QUALIFY take > 0
)
SELECT
    depot, category, count(qty_erp) AS erp_lines, sum(qty_erp)::DOUBLE AS erp_qty,
    count(qty_erp) FILTER (qty_wms IS NULL) AS residual_lines,
    coalesce(sum(qty_erp) FILTER (qty_wms IS NULL), 0)::DOUBLE AS residual_qty,
    coalesce(sum(demand), 0)::DOUBLE AS withdraw_qty,
    count(take) AS records, coalesce(sum(floor(take)), 0)::BIGINT AS units
FROM (SELECT * FROM keyed UNION ALL BY NAME SELECT * FROM demands UNION ALL BY NAME SELECT * FROM takes)
GROUP BY depot, category
