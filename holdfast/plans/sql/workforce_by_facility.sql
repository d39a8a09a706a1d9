SELECT facility_id, lower(kind) AS kind, count(age) AS worker_count,
       count(*) FILTER (lower(health) = 'healthy') AS healthy_count, avg(age) AS mean_age,
       rank() OVER (PARTITION BY lower(kind) ORDER BY count(age) DESC) AS staff_rank
FROM facilities LEFT JOIN (workers JOIN residents USING (resident_id)) ON workplace_id = facility_id
GROUP BY facility_id, facilities.kind
