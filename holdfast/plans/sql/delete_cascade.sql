WITH closed AS (
    SELECT facility_id FROM change_requests WHERE target = 'facilities' AND op = 'delete'
    INTERSECT SELECT facility_id FROM facilities
    EXCEPT SELECT facility_id FROM houses JOIN residents USING (house_no)
    EXCEPT SELECT facility_id FROM warehouses JOIN weapons ON warehouse_id = facility_id
    EXCEPT SELECT facility_id FROM warehouses JOIN foods ON warehouse_id = facility_id
    EXCEPT SELECT facility_id FROM clinics JOIN medicines ON clinic_id = facility_id
),
leavers AS (
    SELECT resident_id FROM change_requests WHERE target = 'residents' AND op = 'delete'
    INTERSECT SELECT resident_id FROM residents
)
SELECT 'facilities' AS table_name, facility_id AS row_id, false AS cascaded FROM closed
UNION ALL SELECT 'houses', facility_id, true FROM houses JOIN closed USING (facility_id)
UNION ALL SELECT 'farms', facility_id, true FROM farms JOIN closed USING (facility_id)
UNION ALL SELECT 'clinics', facility_id, true FROM clinics JOIN closed USING (facility_id)
UNION ALL SELECT 'warehouses', facility_id, true FROM warehouses JOIN closed USING (facility_id)
UNION ALL SELECT 'residents', resident_id, false FROM leavers
UNION ALL SELECT 'workers', resident_id, true FROM workers JOIN leavers USING (resident_id)
