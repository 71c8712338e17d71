SELECT
    sku, lot, category, gap::DOUBLE AS gap, gap_rank, reached::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN reached - size < 0.8 * whole THEN 'A' WHEN reached - size < 0.95 * whole THEN 'B' ELSE 'C' END
        AS gap_class
FROM (
    SELECT *, abs(gap) AS size, row_number() OVER ranked AS gap_rank,
           sum(abs(gap)) OVER ranked AS reached, sum(abs(gap)) OVER () AS whole
    FROM comparison WHERE gap <> 0
    WINDOW ranked AS (ORDER BY abs(gap) DESC, sku, lot NULLS FIRST, category)
)
