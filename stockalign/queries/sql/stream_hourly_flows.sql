SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', moved_at))) AS hour_start, site, category,
    count(*) AS movement_count, count(*) FILTER (is_late) AS late_count,
    sum(greatest(qty, 0))::DOUBLE AS qty_in, sum(greatest(-qty, 0))::DOUBLE AS qty_out
FROM movements
GROUP BY ALL
