WITH last_assignments AS (
    SELECT resident_id, facility_id, seq
    FROM change_requests
    WHERE target = 'workers' AND op = 'assign'
      AND (facility_id IS NULL OR facility_id IN (SELECT facility_id FROM facilities))
    QUALIFY row_number() OVER (PARTITION BY resident_id ORDER BY seq DESC) = 1
)
SELECT resident_id, workplace_id AS old_workplace_id,
       CASE WHEN seq IS NULL THEN workplace_id ELSE facility_id END AS workplace_id, seq AS last_seq
FROM workers LEFT JOIN last_assignments USING (resident_id)
