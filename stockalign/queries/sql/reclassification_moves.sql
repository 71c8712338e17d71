WITH stretches AS (
    SELECT *, sum(abs(gap)) OVER (
        PARTITION BY sku, gap < 0 ORDER BY abs(gap) DESC, lot NULLS FIRST, category
    ) AS stop, stop - abs(gap) AS start
    FROM comparison WHERE gap <> 0
)
SELECT
    g.sku, g.lot AS from_lot, g.category AS from_category, t.lot AS to_lot, t.category AS to_category,
    (least(g.stop, t.stop) - greatest(g.start, t.start))::DOUBLE AS qty
FROM stretches g JOIN stretches t ON t.sku = g.sku AND t.start < g.stop AND g.start < t.stop
WHERE g.gap < 0 AND t.gap > 0
