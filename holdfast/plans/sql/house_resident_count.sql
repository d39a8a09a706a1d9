WITH leavers AS (
    SELECT DISTINCT resident_id, true AS leaves
    FROM change_requests WHERE target = 'residents' AND op = 'delete'
)
SELECT facility_id, house_no, count(resident_id) AS count_before,
       count(resident_id) FILTER (leaves IS NULL) AS resident_count
FROM houses LEFT JOIN residents USING (house_no) LEFT JOIN leavers USING (resident_id)
GROUP BY ALL
