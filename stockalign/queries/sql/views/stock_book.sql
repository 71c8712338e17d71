SELECT
    coalesce(trim(l.item, blanks), 'None') AS item,
    coalesce(trim(l.depot, blanks), 'None') AS depot,
    coalesce(trim(l.loc, blanks), 'None') AS loc,
    CASE WHEN trim(l.lot, blanks) NOT IN placeholders THEN trim(l.lot, blanks) END AS lot,
    coalesce(sum(l.qty), 0) AS qty
FROM erp_location l CROSS JOIN cleaning
GROUP BY ALL
