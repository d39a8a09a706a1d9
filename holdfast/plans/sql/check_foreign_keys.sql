WITH links (seq, target, parent_table, missing_id) AS (
    SELECT seq, target, CASE
        WHEN target IN ('houses', 'farms', 'clinics', 'warehouses', 'workers') THEN 'facilities'
        WHEN target IN ('weapons', 'foods') THEN 'warehouses'
        WHEN target = 'medicines' THEN 'clinics'
    END, facility_id FROM intake_rows
    UNION ALL SELECT seq, target, 'houses', house_no FROM intake_rows WHERE target = 'residents'
    UNION ALL SELECT seq, target, 'residents', resident_id FROM intake_rows WHERE target = 'workers'
),
parents (parent_table, missing_id) AS (
    SELECT target,
           CASE target WHEN 'houses' THEN house_no WHEN 'residents' THEN resident_id
                       ELSE facility_id END
    FROM intake_rows
    UNION ALL SELECT 'facilities', facility_id FROM facilities
    UNION ALL SELECT 'warehouses', facility_id FROM warehouses
    UNION ALL SELECT 'clinics', facility_id FROM clinics
    UNION ALL SELECT 'houses', house_no FROM houses
    UNION ALL SELECT 'residents', resident_id FROM residents
)
SELECT * FROM links ANTI JOIN parents USING (parent_table, missing_id)
WHERE parent_table IS NOT NULL AND missing_id IS NOT NULL
