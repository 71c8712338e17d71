WITH lines AS (
    SELECT e.*, b.qty_wms::DECIMAL(38, 6) + c.surplus::DECIMAL(38, 6) - c.confirmed::DECIMAL(38, 6) AS held
    FROM archived_erp_lines e
    JOIN confirmed_surplus c
        ON (c.snapshot_date, c.sku, c.lot, c.category) IS NOT DISTINCT FROM (e.snapshot_date, e.sku, e.lot, e.category)
    JOIN nightly_comparison b
        ON (b.snapshot_date, b.sku, b.lot, b.category) IS NOT DISTINCT FROM (e.snapshot_date, e.sku, e.lot, e.category)
    WHERE e.depot IN ('100', '150', '200', '400')
        AND e.snapshot_date NOT IN (SELECT snapshot_date FROM nightly_extract_checks WHERE status <> 'OK')
), stocks AS (
    SELECT
        snapshot_date, sku, lot, category, item_type, depot, greatest(sum(qty_erp), 0) AS stock,
        sum(sum(qty_erp)) OVER (PARTITION BY snapshot_date, sku, lot, category, item_type) - max(held) AS surplus
    FROM lines
    GROUP BY snapshot_date, sku, lot, category, item_type, depot
), amounts AS (
    SELECT *, least(stock, greatest(surplus - (sum(stock) OVER in_turn - stock), 0)) AS amount
    FROM stocks
    WHERE category IN ('STOCK', 'NDISP') AND item_type || depot IN ('A01100', 'A01150', 'A06400')
        OR category IN ('DES', 'DEF') AND depot = '200'
    WINDOW in_turn AS (PARTITION BY snapshot_date, sku, lot, category, item_type ORDER BY depot)
), takes AS (
    SELECT e.*, least(qty_erp, demand - (sum(qty_erp) OVER in_turn - qty_erp)) AS take
    FROM (SELECT (snapshot_date, sku, lot, category, depot) AS place, sum(amount) AS demand FROM amounts GROUP BY ALL)
    JOIN lines e ON place IS NOT DISTINCT FROM (e.snapshot_date, e.sku, e.lot, e.category, e.depot)
    WHERE qty_erp > 0
    WINDOW in_turn AS (PARTITION BY place ORDER BY qty_erp DESC, sku_erp, item_type ROWS UNBOUNDED PRECEDING)
    QUALIFY take > 0
)
SELECT
    snapshot_date, 100 AS CONO, depot AS WHLO, sku_erp AS ITNO, category AS WHSL, coalesce(lot, '') AS BANO,
    floor(take)::BIGINT AS STQI, 2 AS STAG, 'ECART' AS BREM, 'X01' AS RSCD
FROM takes
