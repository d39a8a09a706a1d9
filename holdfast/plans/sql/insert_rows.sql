WITH inserts AS (
    SELECT DISTINCT seq, target, item_id, facility_id, coalesce(
        item_id IS NULL OR facility_id IS NULL
        OR length(item_type) > CASE target WHEN 'medicines' THEN 255 ELSE 100 END
        OR target = 'foods' AND weight_kg IS NULL
        OR target = 'weapons' AND (
            ammo IS NULL OR coalesce(lower(availability), '') NOT IN ('available', 'unavailable')
        ), false) AS bad
    FROM change_requests WHERE op = 'insert' AND target IN ('weapons', 'foods', 'medicines')
),
items (target, item_id) AS (
    SELECT 'weapons', weapon_id FROM weapons
    UNION ALL SELECT 'foods', food_id FROM foods
    UNION ALL SELECT 'medicines', medicine_id FROM medicines
),
stores (target, facility_id) AS (
    SELECT unnest(['weapons', 'foods']), facility_id FROM warehouses
    UNION ALL SELECT 'medicines', facility_id FROM clinics
)
SELECT seq, target, item_id, CASE
    WHEN bad THEN 'BAD_ROW'
    WHEN items.item_id IS NOT NULL OR seq > min(seq) OVER (PARTITION BY target, item_id, bad)
        THEN 'DUPLICATE_KEY'
    WHEN stores.facility_id IS NULL THEN 'NO_PARENT'
    ELSE 'OK'
END AS reason
FROM inserts LEFT JOIN items USING (target, item_id) LEFT JOIN stores USING (target, facility_id)
