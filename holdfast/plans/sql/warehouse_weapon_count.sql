SELECT facility_id, count(weapon_id) AS weapon_count
FROM warehouses LEFT JOIN weapons ON warehouse_id = facility_id
GROUP BY ALL
