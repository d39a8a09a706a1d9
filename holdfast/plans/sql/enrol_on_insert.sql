SELECT resident_id, workplace_id, NULL::BIGINT AS enrolled_seq FROM workers
UNION ALL
SELECT resident_id, NULL, min(seq)
FROM change_requests ANTI JOIN workers USING (resident_id)
WHERE target = 'residents' AND op = 'insert' AND resident_id IS NOT NULL AND age >= 15
GROUP BY resident_id
