WITH people AS (
    SELECT CASE WHEN age < 15 THEN 'child' ELSE 'working_age' END AS band, lower(health) AS state,
           age, workers.resident_id AS worker_id, workplace_id
    FROM residents LEFT JOIN workers USING (resident_id)
)
SELECT ['detail', 'by_age', 'by_health', 'total'][grouping(band, state) + 1] AS level,
       coalesce(band, 'all') AS age_group, coalesce(state, 'all') AS health,
       count(*) AS resident_count, count(worker_id) AS worker_count,
       count(workplace_id) AS assigned_count, avg(age) AS mean_age
FROM people
GROUP BY CUBE (band, state)
