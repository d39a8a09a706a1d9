WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY house_no ORDER BY seq) AS nth
    FROM (
        SELECT DISTINCT seq, resident_id, house_no
        FROM change_requests WHERE target = 'residents' AND op = 'insert'
    )
),
opening AS (
    SELECT house_no, capacity - count(resident_id) AS free
    FROM houses LEFT JOIN residents USING (house_no) GROUP BY house_no, capacity
),
waiting AS (
    SELECT seq, resident_id, house_no, row_number() OVER (ORDER BY seq) AS turn
    FROM arrivals LEFT JOIN opening USING (house_no) WHERE nth > coalesce(free, 0)
),
spare AS (
    SELECT house_no, free - count(seq) AS places
    FROM opening LEFT JOIN arrivals USING (house_no) GROUP BY house_no, free HAVING places > 0
),
runs AS (SELECT *, sum(places) OVER (ORDER BY places, house_no) AS last_turn FROM spare)
SELECT seq, resident_id, waiting.house_no AS requested_house_no, runs.house_no AS offered_house_no
FROM waiting LEFT JOIN runs ON turn > last_turn - places AND turn <= last_turn
