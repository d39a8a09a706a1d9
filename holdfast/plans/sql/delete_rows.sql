WITH items (table_name, item_id, facility_id) AS (
    SELECT 'weapons', weapon_id, warehouse_id FROM weapons
    UNION ALL SELECT 'foods', food_id, warehouse_id FROM foods
    UNION ALL SELECT 'medicines', medicine_id, clinic_id FROM medicines
)
SELECT items.*
FROM items ANTI JOIN change_requests r
  ON r.op = 'delete' AND r.target = table_name AND r.item_id = items.item_id
