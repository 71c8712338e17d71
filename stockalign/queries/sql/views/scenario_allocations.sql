SELECT
    d.scenario, d.sku, d.lot, d.category, d.depot,
    row_number() OVER in_turn AS line_rank,
    e.sku_erp, e.qty_erp, d.demand,
    least(e.qty_erp, d.demand - coalesce(sum(e.qty_erp) OVER in_turn, 0)) AS take
FROM scenario_demands d
JOIN erp_lines e
    ON e.sku = d.sku AND e.lot IS NOT DISTINCT FROM d.lot AND e.category = d.category AND e.depot = d.depot
WHERE e.qty_erp > 0
WINDOW in_turn AS (
    PARTITION BY d.scenario, d.sku, d.lot, d.category, d.depot
    ORDER BY e.qty_erp DESC, e.sku_erp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY take > 0
