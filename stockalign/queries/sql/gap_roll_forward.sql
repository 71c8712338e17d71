WITH balances AS (
    SELECT item, depot, loc, lot, coalesce(sum(qty), 0) AS balance FROM erp_location GROUP BY ALL
    UNION ALL BY NAME SELECT DISTINCT *, if(op = 'D', 0, coalesce(qty, 0)) AS balance FROM erp_change
), deltas AS (
    SELECT *, balance - lag(balance, 1, 0) OVER in_turn AS delta
    FROM balances
    WINDOW in_turn AS (PARTITION BY item, depot, loc, lot ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY change_id IS NOT NULL
), events AS (
    SELECT
        CASE WHEN trim(alias_sku, blanks) NOT IN placeholders THEN trim(alias_sku, blanks)
             ELSE coalesce(trim(item, blanks), 'None') END AS sku,
        CASE WHEN trim(d.lot, blanks) NOT IN placeholders THEN trim(d.lot, blanks) END AS lot,
        coalesce(trim(loc, blanks), 'None') AS category,
        if(movement_id IN (SELECT movement_id FROM movements), 'misposted', 'manual') AS part,
        -delta AS amount
    FROM deltas d LEFT JOIN warehouse_aliases USING (item) LEFT JOIN erp_item USING (item) CROSS JOIN cleaning
    WHERE trim(depot, blanks) IN ('100', '150', '200', '400')
    UNION ALL
    SELECT sku, lot, category, if(movement_id IN (SELECT movement_id FROM erp_change), 'misposted', 'unposted'), qty
    FROM movements
    UNION ALL SELECT sku, lot, category, 'opening', gap FROM comparison
)
SELECT
    sku, lot, category,
    sum(if(part = 'opening', amount, 0))::DOUBLE AS opening_gap,
    sum(if(part = 'unposted', amount, 0))::DOUBLE AS unposted,
    sum(if(part = 'misposted', amount, 0))::DOUBLE AS misposted,
    sum(if(part = 'manual', amount, 0))::DOUBLE AS manual,
    sum(amount)::DOUBLE AS closing_gap
FROM events
GROUP BY sku, lot, category
HAVING bool_or(part <> 'opening')
