SELECT item, alias_sku FROM erp_alias WHERE alias_type = 3 AND alias_qualifier = 'WMS'
