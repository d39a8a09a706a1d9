WITH keyed AS (
    SELECT seq, target,
           CASE WHEN target = 'residents' THEN resident_id
                WHEN target IN ('weapons', 'foods', 'medicines') THEN item_id
                ELSE facility_id END AS row_id
    FROM intake_rows
    WHERE target IN ('facilities', 'houses', 'farms', 'clinics', 'warehouses', 'residents',
                     'weapons', 'foods', 'medicines')
),
stored_keys (target, row_id) AS (
    SELECT 'facilities', facility_id FROM facilities
    UNION ALL SELECT 'houses', facility_id FROM houses
    UNION ALL SELECT 'farms', facility_id FROM farms
    UNION ALL SELECT 'clinics', facility_id FROM clinics
    UNION ALL SELECT 'warehouses', facility_id FROM warehouses
    UNION ALL SELECT 'residents', resident_id FROM residents
    UNION ALL SELECT 'weapons', weapon_id FROM weapons
    UNION ALL SELECT 'foods', food_id FROM foods
    UNION ALL SELECT 'medicines', medicine_id FROM medicines
),
judged AS (
    SELECT seq, target, row_id, CASE
        WHEN row_id IS NULL
            THEN CASE WHEN target IN ('houses', 'farms', 'clinics', 'warehouses') THEN 'NULL_KEY' END
        WHEN stored_keys.row_id IS NOT NULL THEN 'KEY_STORED'
        WHEN seq > min(seq) OVER (PARTITION BY target, row_id) THEN 'KEY_REPEATED'
    END AS reason
    FROM keyed LEFT JOIN stored_keys USING (target, row_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
