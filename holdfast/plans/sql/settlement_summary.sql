WITH spare AS (
    SELECT greatest(capacity - count(resident_id), 0) AS places
    FROM houses LEFT JOIN residents USING (house_no) GROUP BY facility_id, capacity
),
sums AS (
    SELECT (SELECT count(*) FROM residents) AS resident_count,
           (SELECT count(*) FROM residents WHERE lower(health) = 'sick') AS sick_count,
           (SELECT coalesce(sum(places), 0)::BIGINT FROM spare) AS free_places,
           (SELECT coalesce(sum(animal_count), 0)::BIGINT FROM farms) AS animal_count,
           (SELECT coalesce(sum(water_l), 0)::DECIMAL(22, 3) FROM warehouses) AS water_l,
           (SELECT coalesce(sum(weight_kg), 0)::DECIMAL(20, 3)
            FROM foods JOIN warehouses ON facility_id = warehouse_id) AS food_kg
)
SELECT *, water_l::DOUBLE / nullif(resident_count, 0) AS water_l_per_resident,
       food_kg::DOUBLE / nullif(resident_count, 0) AS food_kg_per_resident
FROM sums
