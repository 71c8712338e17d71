WITH dates AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM erp_snapshot)
), positions AS (
    SELECT sku_erp, depot, category, lot, snapshot_date, next_date, sum(qty_erp) AS qty
    FROM archived_erp_lines JOIN dates USING (snapshot_date) GROUP BY ALL
), marked AS (
    SELECT *, (lag((next_date, qty)) OVER in_time IS DISTINCT FROM (snapshot_date, qty))::INT AS begins
    FROM positions
    WINDOW in_time AS (PARTITION BY sku_erp, depot, category, lot ORDER BY snapshot_date)
)
SELECT
    sku_erp, depot, category, lot, min(snapshot_date) AS valid_from,
    last(next_date ORDER BY snapshot_date) AS valid_to, qty::DOUBLE AS qty_erp
FROM (
    SELECT *, sum(begins) OVER (PARTITION BY sku_erp, depot, category, lot ORDER BY snapshot_date) AS period
    FROM marked
)
GROUP BY sku_erp, depot, category, lot, period, qty
