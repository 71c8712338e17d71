WITH steps AS (
    SELECT
        coalesce(a.night, b.night + 1) AS night, coalesce(a.category, b.category) AS category,
        coalesce(b.gap, 0) AS earlier, coalesce(a.gap, 0) AS later
    FROM nightly_comparison b FULL JOIN nightly_comparison a
        ON a.night = b.night + 1 AND a.sku = b.sku AND a.lot IS NOT DISTINCT FROM b.lot AND a.category = b.category
)
SELECT
    snapshot_date, category,
    count(*) FILTER (earlier = 0) AS opened, count(*) FILTER (later = 0) AS closed,
    count(*) FILTER (earlier <> 0 AND later <> 0 AND earlier <> later) AS changed,
    count(*) FILTER (earlier = later) AS unchanged, sum(abs(later))::DOUBLE AS gross_gap
FROM steps JOIN nights USING (night)
WHERE night > 1 AND (earlier <> 0 OR later <> 0)
GROUP BY snapshot_date, category
