WITH armoury AS (
    SELECT facility_id, count(weapon_id) AS weapon_count
    FROM warehouses LEFT JOIN weapons ON warehouse_id = facility_id
    GROUP BY facility_id
),
pharmacy AS (
    SELECT facility_id, count(medicine_id) AS medicine_count
    FROM clinics LEFT JOIN medicines ON clinic_id = facility_id
    GROUP BY facility_id
)
SELECT unnest(['house_scan', 'house_occupancy', 'residents_per_house']) AS report,
       count(*) AS row_count
FROM houses
UNION ALL
SELECT 'residents_with_house', count(*) FROM residents SEMI JOIN houses USING (house_no)
UNION ALL
SELECT 'workers_with_workplace', count(*)
FROM workers JOIN residents USING (resident_id) JOIN facilities ON facility_id = workplace_id
UNION ALL
SELECT 'weapons_by_warehouse', coalesce(sum(weapon_count), 0)::BIGINT FROM armoury
UNION ALL
SELECT 'medicines_by_clinic', coalesce(sum(medicine_count), 0)::BIGINT FROM pharmacy
UNION ALL
SELECT 'facility_inventory',
       coalesce(sum(greatest(weapon_count, 1) * greatest(medicine_count, 1)), 0)::BIGINT
FROM armoury FULL JOIN pharmacy USING (facility_id) JOIN facilities USING (facility_id)
