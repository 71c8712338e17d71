WITH reported AS (
    SELECT sku, lot, category, count(*) AS row_count, count(DISTINCT item_type) AS type_count,
           sum(gap) AS total_gap, bool_or(gap < 0) AS shows_surplus
    FROM reconciliation GROUP BY sku, lot, category
), truth AS (
    SELECT sku, lot, category, coalesce(sum(qty_wms), 0) - coalesce(sum(qty_erp), 0) AS gap
    FROM (SELECT * FROM wms_rows UNION ALL BY NAME SELECT * FROM erp_lines WHERE depot IN ('100', '150', '400'))
    GROUP BY sku, lot, category
)
SELECT
    r.sku, r.lot, r.category, row_count, type_count, total_gap::DOUBLE AS reported_gap,
    t.gap::DOUBLE AS true_gap, shows_surplus AND t.gap >= 0 AS false_surplus
FROM reported r JOIN truth t ON t.sku = r.sku AND t.lot IS NOT DISTINCT FROM r.lot AND t.category = r.category
WHERE row_count > 1
