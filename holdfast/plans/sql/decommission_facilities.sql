WITH requests AS (
    SELECT DISTINCT seq, facility_id FROM change_requests WHERE target = 'facilities' AND op = 'delete'
),
in_use AS (
    SELECT facility_id FROM houses JOIN residents USING (house_no)
    UNION SELECT facility_id FROM warehouses JOIN weapons ON warehouse_id = facility_id
    UNION SELECT facility_id FROM warehouses JOIN foods ON warehouse_id = facility_id
    UNION SELECT facility_id FROM clinics JOIN medicines ON clinic_id = facility_id
),
subtypes (id) AS (
    SELECT facility_id FROM houses UNION ALL SELECT facility_id FROM farms
    UNION ALL SELECT facility_id FROM clinics UNION ALL SELECT facility_id FROM warehouses
),
judged AS (
    SELECT seq, facility_id, CASE
        WHEN facilities.facility_id IS NULL THEN 'NOT_FOUND'
        WHEN in_use.facility_id IS NOT NULL THEN 'RESTRICTED'
        WHEN seq > min(seq) OVER (PARTITION BY facility_id) THEN 'NOT_FOUND'
        ELSE 'OK'
    END AS reason
    FROM requests LEFT JOIN facilities USING (facility_id) LEFT JOIN in_use USING (facility_id)
)
SELECT seq, facility_id, reason,
       (SELECT count(*) FROM subtypes WHERE id = facility_id AND reason = 'OK') AS subtype_rows,
       (SELECT count(*) FROM workers WHERE workplace_id = facility_id AND reason = 'OK')
           AS workers_unassigned
FROM judged
