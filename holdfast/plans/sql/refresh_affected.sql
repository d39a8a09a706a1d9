WITH outcomes AS (
    SELECT item_id AS food_id, bool_or(op = 'delete') AS gone,
           arg_max(facility_id, seq)
               FILTER (op = 'move' AND facility_id IN (SELECT facility_id FROM warehouses)) AS moved_to,
           arg_max(weight_kg, seq) FILTER (op = 'amend' AND weight_kg IS NOT NULL) AS amended_kg
    FROM change_requests WHERE target = 'foods'
    GROUP BY item_id
),
lots AS (
    SELECT warehouse_id AS old_store, weight_kg AS old_kg,
           CASE WHEN gone THEN NULL ELSE coalesce(moved_to, warehouse_id) END AS new_store,
           coalesce(amended_kg, weight_kg) AS new_kg
    FROM foods LEFT JOIN outcomes USING (food_id)
),
affected AS (
    SELECT unnest([old_store, new_store]) AS facility_id
    FROM lots WHERE old_store IS DISTINCT FROM new_store OR old_kg <> new_kg
)
SELECT facility_id,
       (SELECT coalesce(sum(old_kg), 0) FROM lots WHERE old_store = facility_id)::DECIMAL(20, 3)
           AS old_food_kg,
       (SELECT coalesce(sum(new_kg), 0) FROM lots WHERE new_store = facility_id)::DECIMAL(20, 3)
           AS food_kg
FROM warehouses SEMI JOIN affected USING (facility_id)
