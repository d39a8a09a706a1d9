WITH cells AS (
    SELECT seq, target, unnest([
        CASE WHEN target = 'facilities' AND coalesce(kind, 'NULL') = 'NULL' THEN 'kind' END,
        CASE WHEN facility_id IS NULL AND target IN (
            'houses', 'farms', 'clinics', 'warehouses', 'weapons', 'foods', 'medicines'
        ) THEN 'facility_id' END,
        CASE WHEN target IN ('houses', 'residents') AND house_no IS NULL THEN 'house_no' END,
        CASE WHEN target = 'residents' AND coalesce(age, 'NULL') = 'NULL' THEN 'age' END,
        CASE WHEN target = 'foods' AND coalesce(weight_kg, 'NULL') = 'NULL' THEN 'weight_kg' END,
        CASE WHEN target = 'workers' AND resident_id IS NULL THEN 'resident_id' END,
        CASE WHEN target = 'farms' AND animal_count = 'NULL' THEN 'animal_count' END,
        CASE WHEN target = 'warehouses' AND water_l = 'NULL' THEN 'water_l' END,
        CASE WHEN target = 'weapons' AND ammo = 'NULL' THEN 'ammo' END,
        CASE WHEN target = 'weapons' AND availability = 'NULL' THEN 'availability' END,
        CASE WHEN target = 'residents' AND health = 'NULL' THEN 'health' END
    ]) AS column_name
    FROM intake_rows
)
SELECT * FROM cells WHERE column_name IS NOT NULL
