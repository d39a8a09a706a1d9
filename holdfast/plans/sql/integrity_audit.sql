WITH subtypes (table_name, facility_id) AS (
    SELECT 'houses', facility_id FROM houses
    UNION ALL SELECT 'farms', facility_id FROM farms
    UNION ALL SELECT 'clinics', facility_id FROM clinics
    UNION ALL SELECT 'warehouses', facility_id FROM warehouses
)
SELECT table_name, facility_id AS row_id, 'NO_FACILITY' AS finding
FROM subtypes ANTI JOIN facilities USING (facility_id)
UNION ALL
SELECT 'workers', resident_id, 'NO_FACILITY'
FROM workers ANTI JOIN facilities ON facility_id = workplace_id WHERE workplace_id IS NOT NULL
UNION ALL
SELECT 'weapons', weapon_id, 'NO_WAREHOUSE'
FROM weapons ANTI JOIN warehouses ON facility_id = warehouse_id
UNION ALL
SELECT 'foods', food_id, 'NO_WAREHOUSE' FROM foods ANTI JOIN warehouses ON facility_id = warehouse_id
UNION ALL
SELECT 'medicines', medicine_id, 'NO_CLINIC'
FROM medicines ANTI JOIN clinics ON facility_id = clinic_id
UNION ALL
SELECT 'residents', resident_id, 'NO_HOUSE' FROM residents ANTI JOIN houses USING (house_no)
UNION ALL
SELECT 'workers', resident_id, 'NO_RESIDENT' FROM workers ANTI JOIN residents USING (resident_id)
UNION ALL
SELECT 'houses', facility_id, 'OVER_CAPACITY' FROM houses JOIN residents USING (house_no)
GROUP BY facility_id, capacity HAVING capacity IS NULL OR capacity < count(*)
UNION ALL
SELECT 'residents', resident_id, 'NOT_ENROLLED'
FROM residents ANTI JOIN workers USING (resident_id) WHERE age >= 15
UNION ALL
SELECT 'workers', resident_id, 'UNDER_AGE'
FROM workers JOIN residents USING (resident_id) WHERE age < 15
UNION ALL
SELECT 'facilities', facility_id, 'SEVERAL_SUBTYPES' FROM facilities JOIN subtypes USING (facility_id)
GROUP BY facility_id HAVING count(*) > 1
