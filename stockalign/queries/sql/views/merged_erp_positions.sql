SELECT item, depot, loc, lot, coalesce(qty, 0) AS qty, changed_at
FROM (
    SELECT item, depot, loc, lot, sum(qty) AS qty, 'I' AS op FROM erp_location GROUP BY item, depot, loc, lot
    UNION ALL BY NAME SELECT * FROM erp_change
)
QUALIFY op <> 'D'
    AND row_number() OVER (PARTITION BY item, depot, loc, lot ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
