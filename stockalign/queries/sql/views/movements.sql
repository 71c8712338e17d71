SELECT
    m.movement_id, m.moved_at, m.logged_at,
    coalesce(trim(m.site, blanks), 'None') AS site,
    coalesce(trim(m.sku, blanks), 'None') AS sku,
    CASE WHEN trim(m.lot, blanks) NOT IN placeholders THEN trim(m.lot, blanks) END AS lot,
    coalesce(trim(m.quality, blanks), 'None') AS quality,
    coalesce(mapped_category, 'UNMAPPED') AS category,
    coalesce(m.qty, 0) AS qty,
    m.logged_at > m.moved_at + INTERVAL 6 HOUR AS is_late
FROM distinct_movements m CROSS JOIN cleaning
LEFT JOIN quality_categories ON code = trim(m.quality, blanks)
