WITH regulated AS (
    SELECT
        sku, lot, category, sum(surplus) AS surplus,
        sum(surplus) FILTER (coalesce(withdraw_100, withdraw_400, withdraw_200) IS NULL) AS no_rule,
        sum(surplus - withdraw_total)
            FILTER (coalesce(withdraw_100, withdraw_400, withdraw_200) IS NOT NULL) AS depot_short
    FROM regulation GROUP BY sku, lot, category
), taken AS (
    SELECT sku, lot, category, sum(floor(take)) AS exported, sum(take - floor(take)) AS truncated
    FROM allocation GROUP BY sku, lot, category
)
SELECT
    c.sku, c.lot, c.category, (-c.gap)::DOUBLE AS surplus,
    if(c.status = 'ERP_ONLY', -c.gap, 0)::DOUBLE AS not_in_wms,
    coalesce(-c.gap - r.surplus, 0)::DOUBLE AS type_split,
    coalesce(r.no_rule, 0)::DOUBLE AS no_rule,
    coalesce(r.depot_short, 0)::DOUBLE AS depot_short,
    coalesce(t.truncated, 0)::DOUBLE AS truncated,
    coalesce(t.exported, 0)::DOUBLE AS exported
FROM comparison c
LEFT JOIN regulated r ON r.sku = c.sku AND r.lot IS NOT DISTINCT FROM c.lot AND r.category = c.category
LEFT JOIN taken t ON t.sku = c.sku AND t.lot IS NOT DISTINCT FROM c.lot AND t.category = c.category
WHERE c.gap < 0
