WITH armoury AS (
    SELECT facility_id, weapon_type, ammo,
           (SELECT coalesce(sum(weight_kg), 0) FROM foods WHERE foods.warehouse_id = facility_id) AS kg
    FROM warehouses LEFT JOIN weapons ON warehouse_id = facility_id
),
pharmacy AS (
    SELECT facility_id, purpose, expires_on
    FROM clinics LEFT JOIN medicines ON clinic_id = facility_id
)
SELECT kind, weapon_type, ammo, kg::DECIMAL(20, 3) AS food_kg, purpose, expires_on
FROM armoury
FULL JOIN pharmacy USING (facility_id)
JOIN facilities USING (facility_id)
