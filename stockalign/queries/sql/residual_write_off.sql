SELECT
    a.sku, a.lot, a.category, depot, line_rank, sku_erp, take::DOUBLE AS take, floor(a.take)::BIGINT AS units,
    CASE
        WHEN d.cause = 'OTHER_CATEGORY' THEN 'REGRADED'
        WHEN t.lot IS NOT NULL THEN 'TYPO'
        WHEN a.lot IS NOT NULL AND n.status <> 'ERP_ONLY' THEN 'LOTLESS'
        ELSE 'WRITE_OFF'
    END AS outcome
FROM allocation a
JOIN unmatched_key_diagnosis d ON d.sku = a.sku AND d.lot IS NOT DISTINCT FROM a.lot AND d.category = a.category
LEFT JOIN lot_typo_candidates t ON t.sku = a.sku AND t.lot = a.lot AND t.category = a.category
LEFT JOIN comparison n ON n.sku = a.sku AND n.lot IS NULL AND n.category = a.category
