WITH marked AS (
    SELECT *, (lag((night + 1, gap < 0)) OVER in_time IS DISTINCT FROM (night, gap < 0))::INT AS begins
    FROM nightly_comparison WHERE gap <> 0
    WINDOW in_time AS (PARTITION BY sku, lot, category ORDER BY night)
)
SELECT
    sku, lot, category, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*)::INT AS night_count, first(gap ORDER BY abs(gap) DESC)::DOUBLE AS peak_gap,
    max(night) = (SELECT max(night) FROM nights) AS is_open
FROM (SELECT *, sum(begins) OVER (PARTITION BY sku, lot, category ORDER BY night) AS episode FROM marked)
GROUP BY sku, lot, category, episode
