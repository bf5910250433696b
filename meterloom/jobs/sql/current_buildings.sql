-- Each building's record in the latest upload that has it.
SELECT num_ens_inventari AS building_code, municipi, sup_const_total, ref_cadastral
FROM ${inventory_import}
WHERE num_ens_inventari IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY num_ens_inventari ORDER BY file_id DESC) = 1
