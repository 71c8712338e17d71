SELECT
    w.snapshot_date,
    coalesce(trim(w.sku, blanks), 'None') AS sku,
    CASE WHEN trim(w.lot, blanks) NOT IN placeholders THEN trim(w.lot, blanks) END AS lot,
    coalesce(trim(w.quality, blanks), 'None') AS quality,
    coalesce(amount, 0) AS qty_wms,
    coalesce(mapped_category, 'UNMAPPED') AS category
FROM wms_snapshot w CROSS JOIN cleaning
LEFT JOIN quality_categories ON code = trim(w.quality, blanks)
LEFT JOIN readable_quantities ON text = w.qty
