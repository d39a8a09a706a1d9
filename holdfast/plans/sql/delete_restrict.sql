WITH children (facility_id, child_table) AS (
    SELECT facility_id, 'residents' FROM houses JOIN residents USING (house_no)
    UNION ALL SELECT facility_id, 'weapons' FROM warehouses JOIN weapons ON warehouse_id = facility_id
    UNION ALL SELECT facility_id, 'foods' FROM warehouses JOIN foods ON warehouse_id = facility_id
    UNION ALL SELECT facility_id, 'medicines' FROM clinics JOIN medicines ON clinic_id = facility_id
),
requested AS (SELECT facility_id FROM change_requests WHERE target = 'facilities' AND op = 'delete')
SELECT facility_id, child_table, count(*) AS child_rows
FROM children JOIN facilities USING (facility_id) SEMI JOIN requested USING (facility_id)
GROUP BY ALL
