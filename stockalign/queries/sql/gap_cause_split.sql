SELECT
    sku, sum(gross)::DOUBLE AS gross_gap, sum(net)::DOUBLE AS net_gap,
    sum(gross - abs(net))::DOUBLE AS category_error, (sum(abs(net)) - abs(sum(net)))::DOUBLE AS lot_error
FROM (SELECT sku, sum(abs(gap)) AS gross, sum(gap) AS net FROM comparison GROUP BY sku, lot)
GROUP BY sku
HAVING sum(gross) > 0
