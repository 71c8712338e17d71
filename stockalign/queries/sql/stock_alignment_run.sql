WITH held AS (SELECT depot, count(*) AS lines, sum(qty_erp) AS qty FROM erp_lines GROUP BY depot),
left_over AS (SELECT depot, count(*) AS lines, sum(qty_erp) AS qty FROM residual_lines GROUP BY depot),
withdrawn AS (
    SELECT unnest(['100', '150', '200', '400']) AS depot,
           unnest([sum(withdraw_100), sum(withdraw_150), sum(withdraw_200), sum(withdraw_400)]) AS qty
    FROM regulation
),
exported AS (SELECT WHLO AS depot, count(*) AS lines, sum(STQI) AS qty FROM records GROUP BY WHLO)
SELECT
    depot, held.lines AS erp_lines, held.qty::DOUBLE AS erp_qty,
    coalesce(left_over.lines, 0) AS residual_lines, coalesce(left_over.qty, 0)::DOUBLE AS residual_qty,
    coalesce(withdrawn.qty, 0)::DOUBLE AS withdraw_qty,
    coalesce(exported.lines, 0) AS records, coalesce(exported.qty, 0)::BIGINT AS units
FROM held LEFT JOIN left_over USING (depot) LEFT JOIN withdrawn USING (depot) LEFT JOIN exported USING (depot)
