SELECT facility_id, water_l, coalesce(sum(weight_kg), 0)::DECIMAL(20, 3) AS food_kg
FROM warehouses LEFT JOIN foods ON warehouse_id = facility_id
GROUP BY ALL
