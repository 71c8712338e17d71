SELECT * EXCLUDE (scenario) FROM scenario_allocations WHERE scenario = '100_FIRST'
