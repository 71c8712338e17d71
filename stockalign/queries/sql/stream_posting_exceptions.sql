SELECT
    m.movement_id, m.sku, m.logged_at, m.qty::DOUBLE AS qty, count(DISTINCT c.change_id) AS posting_count,
    if(posting_count = 0, 'UNPOSTED', 'DOUBLE') AS status
FROM movements m
LEFT JOIN erp_change c ON c.movement_id = m.movement_id
    AND c.changed_at BETWEEN m.logged_at - INTERVAL 1 HOUR AND m.logged_at + INTERVAL 1 HOUR
GROUP BY m.movement_id, m.sku, m.logged_at, m.qty
HAVING posting_count <> 1
