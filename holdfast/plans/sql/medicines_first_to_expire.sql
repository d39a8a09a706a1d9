SELECT clinic_id,
       (row_number() OVER (PARTITION BY clinic_id ORDER BY expires_on, medicine_id))::INTEGER
           AS use_order,
       medicine_id, purpose, expires_on
FROM medicines JOIN clinics ON facility_id = clinic_id
WHERE expires_on >= DATE '2026-01-01'
QUALIFY use_order <= 5
