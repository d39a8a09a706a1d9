SELECT facility_id, issued_at::DATE AS issued_on,
       count(*) FILTER (target = 'weapons') AS weapon_items,
       count(*) FILTER (target = 'foods') AS food_items,
       count(*) FILTER (target = 'medicines') AS medicine_items,
       coalesce(sum(weight_kg) FILTER (target = 'foods'), 0)::DECIMAL(20, 3) AS food_kg
FROM (SELECT DISTINCT * FROM change_requests)
WHERE op = 'insert' AND target IN ('weapons', 'foods', 'medicines')
  AND facility_id IS NOT NULL AND issued_at IS NOT NULL
GROUP BY ALL
