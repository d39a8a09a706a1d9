WITH closed AS (
    SELECT facility_id FROM change_requests WHERE target = 'facilities' AND op = 'delete'
    INTERSECT SELECT facility_id FROM facilities
    EXCEPT SELECT facility_id FROM houses JOIN residents USING (house_no)
    EXCEPT SELECT facility_id FROM warehouses JOIN weapons ON warehouse_id = facility_id
    EXCEPT SELECT facility_id FROM warehouses JOIN foods ON warehouse_id = facility_id
    EXCEPT SELECT facility_id FROM clinics JOIN medicines ON clinic_id = facility_id
)
SELECT resident_id, nullif(workplace_id, facility_id) AS workplace_id,
       facility_id AS lost_workplace_id
FROM workers LEFT JOIN closed ON facility_id = workplace_id
