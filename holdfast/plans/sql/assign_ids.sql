WITH keyed AS (
    SELECT seq, target,
           CASE target WHEN 'facilities' THEN facility_id WHEN 'residents' THEN resident_id
                       ELSE item_id END AS id
    FROM intake_rows
    WHERE target IN ('facilities', 'residents', 'weapons', 'foods', 'medicines')
),
in_use AS (
    SELECT target, id FROM keyed
    UNION ALL SELECT 'facilities', facility_id FROM facilities
    UNION ALL SELECT 'residents', resident_id FROM residents
    UNION ALL SELECT 'weapons', weapon_id FROM weapons
    UNION ALL SELECT 'foods', food_id FROM foods
    UNION ALL SELECT 'medicines', medicine_id FROM medicines
)
SELECT seq, target,
       coalesce(id, highest + row_number() OVER (PARTITION BY target, id ORDER BY seq)) AS row_id,
       id IS NULL AS was_assigned
FROM keyed
JOIN (SELECT target, greatest(max(id), 0) AS highest FROM in_use GROUP BY target) USING (target)
