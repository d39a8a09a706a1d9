SELECT 'foods' AS table_name, facility_id,
       count(food_id) FILTER (expires_on < DATE '2026-01-01') AS removed_items,
       count(food_id) - removed_items AS kept_items,
       coalesce(sum(weight_kg) FILTER (expires_on < DATE '2026-01-01'), 0)::DECIMAL(20, 3)
           AS removed_kg,
       (coalesce(sum(weight_kg), 0) - removed_kg)::DECIMAL(20, 3) AS kept_kg
FROM warehouses LEFT JOIN foods ON warehouse_id = facility_id
GROUP BY facility_id
UNION ALL
SELECT 'medicines', facility_id,
       count(medicine_id) FILTER (expires_on < DATE '2026-01-01') AS removed_items,
       count(medicine_id) - removed_items, NULL, NULL
FROM clinics LEFT JOIN medicines ON clinic_id = facility_id
GROUP BY facility_id
