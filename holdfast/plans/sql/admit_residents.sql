WITH arrivals AS (
    SELECT DISTINCT seq, resident_id, house_no
    FROM change_requests WHERE target = 'residents' AND op = 'insert'
),
occupied AS (
    SELECT house_no, capacity, count(resident_id) AS occupancy
    FROM houses LEFT JOIN residents USING (house_no) GROUP BY ALL
)
SELECT seq, resident_id, house_no, CASE
    WHEN occupancy IS NULL THEN 'HOUSE_NOT_FOUND'
    WHEN capacity IS NULL THEN 'CAPACITY_NULL'
    WHEN occupancy + row_number() OVER (PARTITION BY house_no ORDER BY seq) > capacity
        THEN 'HOUSE_FULL'
    ELSE 'OK'
END AS reason
FROM arrivals LEFT JOIN occupied USING (house_no)
