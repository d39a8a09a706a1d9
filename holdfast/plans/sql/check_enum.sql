SELECT seq, 'health' AS column_name, health AS value
FROM intake_rows
WHERE target = 'residents' AND health <> 'NULL'
  AND lower(health) NOT IN ('healthy', 'sick', 'incapacitated')
UNION ALL
SELECT seq, 'availability', availability
FROM intake_rows
WHERE target = 'weapons' AND availability <> 'NULL'
  AND lower(availability) NOT IN ('available', 'unavailable')
