WITH items (facility_id, table_name, item_type, usable, ammo, kg) AS (
    SELECT facility_id, 'weapons', weapon_type, lower(availability) = 'available', ammo, NULL
    FROM weapons JOIN warehouses ON facility_id = warehouse_id
    UNION ALL
    SELECT facility_id, 'foods', food_type, coalesce(expires_on >= DATE '2026-01-01', true), NULL,
           weight_kg
    FROM foods JOIN warehouses ON facility_id = warehouse_id
    UNION ALL
    SELECT facility_id, 'medicines', purpose, coalesce(expires_on >= DATE '2026-01-01', true), NULL,
           NULL
    FROM medicines JOIN clinics ON facility_id = clinic_id
)
SELECT facility_id, table_name, lower(coalesce(item_type, '')) AS item_type,
       count(*) AS item_count, count(*) FILTER (usable) AS usable_count,
       sum(ammo)::BIGINT AS total_ammo, sum(kg)::DECIMAL(20, 3) AS total_kg
FROM items
GROUP BY ALL
