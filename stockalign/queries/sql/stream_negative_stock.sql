WITH balances AS (
    SELECT m.*, coalesce(o.qty, 0) + sum(m.qty) OVER (
        PARTITION BY m.sku, m.lot, m.category ORDER BY m.moved_at, m.movement_id
    ) AS balance
    FROM movements m
    LEFT JOIN (SELECT sku, lot, category, sum(qty_wms) AS qty FROM wms_rows GROUP BY ALL) o
        ON o.sku = m.sku AND o.lot IS NOT DISTINCT FROM m.lot AND o.category = m.category
)
SELECT
    movement_id, sku, lot, category, moved_at,
    (balance - qty)::DOUBLE AS balance_before, balance::DOUBLE AS balance_after
FROM balances
WHERE balance - qty >= 0 AND balance < 0
