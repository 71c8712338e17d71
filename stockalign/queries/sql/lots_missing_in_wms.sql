SELECT lot FROM erp_lines WHERE category <> 'RETOUR'
EXCEPT
SELECT lot FROM wms_rows WHERE quality <> 'RET'
