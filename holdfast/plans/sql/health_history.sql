WITH states AS (
    SELECT resident_id, NULL::BIGINT AS seq, lower(health) AS health FROM residents
    UNION
    SELECT resident_id, seq, lower(health)
    FROM change_requests SEMI JOIN residents USING (resident_id)
    WHERE target = 'residents' AND op = 'set_health'
      AND lower(health) IN ('healthy', 'sick', 'incapacitated')
),
spells AS (
    SELECT * FROM states
    QUALIFY health IS DISTINCT FROM lag(health) OVER (PARTITION BY resident_id ORDER BY seq NULLS FIRST)
)
SELECT resident_id, (row_number() OVER life - 1)::INTEGER AS spell_no, health, seq AS from_seq,
       lead(seq) OVER life AS to_seq, lead(seq) OVER life IS NULL AS is_current
FROM spells
WINDOW life AS (PARTITION BY resident_id ORDER BY seq NULLS FIRST)
