WITH cells (seq, column_name, cell, fallback) AS (
    SELECT seq, 'animal_count', animal_count, '0' FROM intake_rows WHERE target = 'farms'
    UNION ALL SELECT seq, 'water_l', water_l, '0.000' FROM intake_rows WHERE target = 'warehouses'
    UNION ALL SELECT seq, 'health', health, 'healthy' FROM intake_rows WHERE target = 'residents'
    UNION ALL SELECT seq, 'ammo', ammo, '0' FROM intake_rows WHERE target = 'weapons'
    UNION ALL
    SELECT seq, 'availability', availability, 'available' FROM intake_rows WHERE target = 'weapons'
)
SELECT seq, column_name, nullif(coalesce(cell, fallback), 'NULL') AS value,
       cell IS NULL AS was_omitted
FROM cells
