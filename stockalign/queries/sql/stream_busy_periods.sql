WITH marked AS (
    SELECT *, coalesce(moved_at > lag(moved_at) OVER in_time + INTERVAL 30 MINUTE, true)::INT AS begins
    FROM movements
    WINDOW in_time AS (PARTITION BY site, sku ORDER BY moved_at)
)
SELECT
    site, sku, min(moved_at) AS started_at, max(moved_at) AS ended_at,
    count(*) AS movement_count, sum(qty)::DOUBLE AS net_qty
FROM (SELECT *, sum(begins) OVER (PARTITION BY site, sku ORDER BY moved_at) AS period FROM marked)
GROUP BY site, sku, period
