WITH bounds (target, column_name, form, size) AS (
    VALUES ('facilities', 'kind', 'text', 255), ('farms', 'crop', 'text', 255),
           ('medicines', 'item_type', 'text', 255), ('weapons', 'item_type', 'text', 100),
           ('foods', 'item_type', 'text', 100), ('houses', 'capacity', 'int', NULL),
           ('farms', 'animal_count', 'int', NULL), ('residents', 'age', 'int', NULL),
           ('weapons', 'ammo', 'int', NULL), ('warehouses', 'water_l', 'decimal', 12),
           ('foods', 'weight_kg', 'decimal', 10), ('foods', 'expires_on', 'date', NULL),
           ('medicines', 'expires_on', 'date', NULL)
),
cells AS (
    UNPIVOT intake_rows
    ON kind, crop, item_type, capacity, animal_count, age, ammo, water_l, weight_kg, expires_on
    INTO NAME column_name VALUE cell
),
judged AS (
    SELECT seq, column_name, CASE
        WHEN form = 'text' AND length(cell) > size THEN 'TOO_LONG'
        WHEN form = 'int' AND NOT regexp_full_match(cell, '[+-]?[0-9]+') THEN 'NOT_A_NUMBER'
        WHEN form = 'int' AND try_cast(cell AS INTEGER) IS NULL THEN 'OUT_OF_RANGE'
        WHEN form = 'decimal' AND NOT regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN 'NOT_A_NUMBER'
        WHEN size = 12 AND try_cast(cell AS DECIMAL(12, 3)) IS NULL THEN 'OUT_OF_RANGE'
        WHEN size = 10 AND try_cast(cell AS DECIMAL(10, 3)) IS NULL THEN 'OUT_OF_RANGE'
        WHEN form = 'date'
            AND try_cast(regexp_extract(cell, '^[1-9]\d{3}-\d\d-\d\d$') AS DATE) IS NULL
            THEN 'BAD_DATE'
    END AS reason
    FROM cells JOIN bounds USING (target, column_name)
    WHERE cell <> 'NULL'
)
SELECT * FROM judged WHERE reason IS NOT NULL
