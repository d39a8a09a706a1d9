WITH requests AS (
    SELECT DISTINCT seq, target, f.facility_id AS old_key, new_facility_id AS new_key
    FROM change_requests LEFT JOIN facilities f USING (facility_id)
    WHERE target = 'facilities' AND op = 'rekey'
    UNION ALL
    SELECT DISTINCT seq, target, h.house_no, r.house_no
    FROM change_requests r LEFT JOIN houses h USING (facility_id)
    WHERE target = 'houses' AND op = 'renumber'
),
children (target, old_key) AS (
    SELECT 'houses', house_no FROM residents
    UNION SELECT 'facilities', workplace_id FROM workers
    UNION SELECT 'facilities', facility_id FROM houses
    UNION SELECT 'facilities', facility_id FROM farms
    UNION SELECT 'facilities', facility_id FROM clinics
    UNION SELECT 'facilities', facility_id FROM warehouses
),
taken (target, new_key) AS (
    SELECT 'houses', house_no FROM houses UNION SELECT 'facilities', facility_id FROM facilities
)
SELECT seq, target, old_key, new_key, CASE
    WHEN old_key IS NULL THEN 'NOT_FOUND'
    WHEN new_key IS NULL THEN 'NULL_KEY'
    WHEN new_key = old_key THEN 'OK'
    WHEN children.old_key IS NOT NULL THEN 'HAS_CHILDREN'
    WHEN taken.new_key IS NOT NULL THEN 'KEY_TAKEN'
    ELSE 'OK'
END AS reason
FROM requests LEFT JOIN children USING (target, old_key) LEFT JOIN taken USING (target, new_key)
