SELECT
    category, (row_number() OVER (PARTITION BY category ORDER BY sum(abs(gap)) DESC, sku))::INT AS gap_rank,
    sku, sum(abs(gap))::DOUBLE AS gross_gap, sum(gap)::DOUBLE AS net_gap, count(*) AS key_count,
    first(lot ORDER BY abs(gap) DESC, lot NULLS FIRST) AS worst_lot
FROM comparison
WHERE gap <> 0
GROUP BY category, sku
QUALIFY gap_rank <= 100
