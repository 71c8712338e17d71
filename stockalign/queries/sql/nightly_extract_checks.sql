WITH stored AS (
    SELECT 'erp' AS source, snapshot_date, qty, [item, item_type, depot, loc, lot, qty, alias_sku] AS whole_row
    FROM erp_snapshot
    UNION ALL SELECT 'wms', snapshot_date, qty, [sku, quality, qty, lot] FROM wms_snapshot
), measured AS (
    SELECT
        source, snapshot_date, count(whole_row) AS row_count,
        count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
        count(whole_row) - count(amount) AS unreadable_rows, coalesce(sum(amount), 0)::DOUBLE AS qty_total
    FROM (SELECT DISTINCT snapshot_date FROM stored) CROSS JOIN unnest(['erp', 'wms']) AS sources(source)
    LEFT JOIN stored USING (source, snapshot_date)
    LEFT JOIN readable_quantities ON text = qty
    GROUP BY source, snapshot_date
)
SELECT
    *, CASE WHEN row_count = 0 THEN 'MISSING' WHEN row_count < 0.8 * previous_rows THEN 'SHRUNK' ELSE 'OK' END AS status
FROM (
    SELECT *, (
        SELECT arg_max(p.row_count, p.snapshot_date) FROM measured p
        WHERE p.source = m.source AND p.snapshot_date < m.snapshot_date AND p.row_count > 0
    ) AS previous_rows
    FROM measured m
)
