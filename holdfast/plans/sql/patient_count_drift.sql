WITH updates AS (
    SELECT DISTINCT seq, resident_id,
           CASE op WHEN 'delete' THEN 'deleted' ELSE lower(health) END AS new_health
    FROM change_requests
    WHERE target = 'residents' AND (
        op = 'delete' OR op = 'set_health' AND lower(health) IN ('healthy', 'sick', 'incapacitated')
    )
),
changes AS (
    SELECT resident_id, lag(new_health, 1, lower(health)) OVER life AS old_health, new_health
    FROM updates JOIN residents USING (resident_id)
    WINDOW life AS (PARTITION BY resident_id ORDER BY seq)
    QUALIFY coalesce(min(seq) FILTER (new_health = 'deleted') OVER life, seq) = seq
)
SELECT old_health, new_health, count(*) AS change_count,
       count(DISTINCT resident_id) AS resident_count,
       change_count * CASE old_health || '>' || new_health
           WHEN 'healthy>sick' THEN 1 WHEN 'sick>healthy' THEN -1 ELSE 0 END AS tally_effect,
       change_count * ((new_health = 'sick')::INTEGER - (old_health = 'sick')::INTEGER) AS sick_effect,
       tally_effect - sick_effect AS drift
FROM changes
GROUP BY old_health, new_health
