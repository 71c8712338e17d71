SELECT sku, lot, category, depot, demand::DOUBLE AS demand FROM scenario_demands WHERE scenario = '100_FIRST'
