SELECT target, max(row_id) AS row_id
FROM (
    SELECT 'facilities' AS target, facility_id AS row_id FROM facilities
    UNION ALL SELECT 'weapons', weapon_id FROM weapons
    UNION ALL SELECT 'foods', food_id FROM foods
    UNION ALL SELECT 'medicines', medicine_id FROM medicines
    UNION ALL SELECT 'residents', resident_id FROM residents
)
GROUP BY target
