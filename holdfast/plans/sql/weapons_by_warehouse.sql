SELECT weapon_type, ammo, warehouse_id
FROM weapons JOIN warehouses ON facility_id = warehouse_id
