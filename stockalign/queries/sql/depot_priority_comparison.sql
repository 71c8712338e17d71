SELECT
    scenario, depot,
    count(DISTINCT (sku, lot, category)) FILTER (take IS NOT NULL) AS key_count,
    count(take) AS line_count,
    coalesce(sum(take), 0)::DOUBLE AS qty,
    coalesce(sum(floor(take)), 0)::BIGINT AS units
FROM unnest(['100_FIRST', '150_FIRST']) AS scenarios(scenario)
CROSS JOIN unnest(['100', '150', '200', '400']) AS depots(depot)
LEFT JOIN scenario_allocations USING (scenario, depot)
GROUP BY scenario, depot
