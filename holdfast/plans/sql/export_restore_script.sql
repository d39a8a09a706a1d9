WITH sound_houses AS (FROM houses SEMI JOIN facilities USING (facility_id)),
sound_farms AS (FROM farms SEMI JOIN facilities USING (facility_id)),
sound_clinics AS (FROM clinics SEMI JOIN facilities USING (facility_id)),
sound_warehouses AS (FROM warehouses SEMI JOIN facilities USING (facility_id)),
sound_residents AS (FROM residents SEMI JOIN sound_houses USING (house_no)),
people AS (
    SELECT r.resident_id, age >= 15 AS is_adult, w.resident_id IS NOT NULL AS is_worker,
           facility_id AS workplace_id
    FROM sound_residents AS r LEFT JOIN workers AS w USING (resident_id)
    LEFT JOIN (SELECT DISTINCT facility_id FROM facilities) ON facility_id = workplace_id
), filled AS (
    SELECT *, heads > 0 AND (capacity IS NULL OR capacity < heads) AS is_overfull
    FROM sound_houses
    LEFT JOIN (SELECT house_no, count(*) AS heads FROM sound_residents GROUP BY ALL) USING (house_no)
), script (step, table_name, row_id, action, cells, quoted) AS (
    SELECT 0, 'facilities', facility_id, 'INSERT', [facility_id::TEXT, kind], [2] FROM facilities
    UNION ALL
    SELECT 1, 'farms', facility_id, 'INSERT', [unpack(COLUMNS(*)::TEXT)], [3] FROM sound_farms
    UNION ALL
    SELECT 2, 'warehouses', facility_id, 'INSERT', [unpack(COLUMNS(*)::TEXT)], [] FROM sound_warehouses
    UNION ALL
    SELECT 3, 'houses', facility_id, 'INSERT',
           [facility_id, house_no, if(is_overfull, heads, capacity)]::TEXT[], []
    FROM filled
    UNION ALL
    SELECT 4, 'residents', resident_id, 'INSERT', [unpack(COLUMNS(*)::TEXT)], [3] FROM sound_residents
    UNION ALL
    SELECT 5, 'houses', facility_id, 'UPDATE', [capacity::TEXT], [] FROM filled WHERE is_overfull
    UNION ALL
    SELECT 6, 'workers', resident_id, 'INSERT', [resident_id, workplace_id]::TEXT[], []
    FROM people WHERE is_worker AND NOT is_adult
    UNION ALL
    SELECT 7, 'workers', resident_id, 'UPDATE', [workplace_id::TEXT], []
    FROM people WHERE is_adult AND workplace_id IS NOT NULL
    UNION ALL
    SELECT 8, 'workers', resident_id, 'DELETE', NULL, [] FROM people WHERE is_adult AND NOT is_worker
    UNION ALL
    SELECT 9, 'clinics', facility_id, 'INSERT', [unpack(COLUMNS(*)::TEXT)], [] FROM sound_clinics
    UNION ALL
    SELECT 10, 'weapons', weapon_id, 'INSERT', [unpack(COLUMNS(*)::TEXT)], [2, 4]
    FROM weapons SEMI JOIN sound_warehouses ON facility_id = warehouse_id
    UNION ALL
    SELECT 11, 'foods', food_id, 'INSERT', [unpack(COLUMNS(*)::TEXT)], [2, 4]
    FROM foods SEMI JOIN sound_warehouses ON facility_id = warehouse_id
    UNION ALL
    SELECT 12, 'medicines', medicine_id, 'INSERT', [unpack(COLUMNS(*)::TEXT)], [2, 3]
    FROM medicines SEMI JOIN sound_clinics ON facility_id = clinic_id
)
SELECT table_name, row_id, action,
       array_to_string([
           CASE WHEN cell IS NULL THEN 'NULL'
                WHEN list_contains(quoted, place)
                THEN '''' || replace(replace(cell, '\', '\\'), '''', '''''') || ''''
                ELSE cell END
           FOR cell, place IN cells
       ], ',') AS literals,
       row_number() OVER (ORDER BY step, row_id) AS position
FROM script
