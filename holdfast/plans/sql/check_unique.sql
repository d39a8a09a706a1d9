WITH claims AS (
    SELECT seq, house_no, row_number() OVER by_number AS nth,
           first_value(facility_id) OVER by_number AS first_id
    FROM intake_rows
    WHERE target = 'houses' AND house_no IS NOT NULL
    WINDOW by_number AS (PARTITION BY house_no ORDER BY seq)
)
SELECT seq, house_no,
       CASE WHEN facility_id IS NULL THEN 'NUMBER_REPEATED' ELSE 'NUMBER_STORED' END AS reason,
       coalesce(facility_id, first_id) AS holder_id
FROM claims LEFT JOIN houses USING (house_no)
WHERE facility_id IS NOT NULL OR nth > 1
