SELECT seq, target,
       try_cast(regexp_extract(capacity, '^[+-]?[0-9]+$') AS INTEGER) AS capacity,
       try_cast(regexp_extract(animal_count, '^[+-]?[0-9]+$') AS INTEGER) AS animal_count,
       try_cast(regexp_extract(age, '^[+-]?[0-9]+$') AS INTEGER) AS age,
       try_cast(regexp_extract(ammo, '^[+-]?[0-9]+$') AS INTEGER) AS ammo,
       try_cast(regexp_extract(water_l, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 3)) AS water_l,
       try_cast(regexp_extract(weight_kg, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 3)) AS weight_kg,
       try_cast(regexp_extract(expires_on, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) AS expires_on
FROM intake_rows
