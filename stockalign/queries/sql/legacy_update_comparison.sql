SELECT
    sku, lot, category, depot,
    coalesce(sum(wanted), 0)::DOUBLE AS legacy_demand,
    coalesce(sum(floor(take)) FILTER (scenario = 'LEGACY'), 0)::BIGINT AS legacy_units,
    (coalesce(sum(wanted), 0) - coalesce(sum(take) FILTER (scenario = 'LEGACY'), 0))::DOUBLE AS legacy_unmet,
    coalesce(sum(floor(take)) FILTER (scenario = '100_FIRST'), 0)::BIGINT AS documented_units
FROM (
    SELECT *, demand AS wanted FROM scenario_demands WHERE scenario = 'LEGACY'
    UNION ALL BY NAME SELECT * FROM scenario_allocations WHERE scenario IN ('LEGACY', '100_FIRST')
)
GROUP BY sku, lot, category, depot
