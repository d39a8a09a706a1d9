WITH birthdays AS (
    SELECT seq, resident_id, r.age AS new_age,
           lag(r.age, 1, residents.age) OVER (PARTITION BY resident_id ORDER BY seq) AS old_age
    FROM (SELECT DISTINCT * FROM change_requests) r JOIN residents USING (resident_id)
    WHERE target = 'residents' AND op = 'set_age' AND r.age IS NOT NULL
)
SELECT resident_id, workplace_id, NULL::BIGINT AS enrolled_seq FROM workers
UNION ALL
SELECT resident_id, NULL, min(seq)
FROM birthdays ANTI JOIN workers USING (resident_id)
WHERE old_age < 15 AND new_age >= 15
GROUP BY resident_id
