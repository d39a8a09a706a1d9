SELECT purpose, expires_on, count(*) OVER (PARTITION BY clinic_id) AS medicine_count, clinic_id
FROM medicines JOIN clinics ON facility_id = clinic_id
