SELECT facility_id, patient_count, count(resident_id) AS worker_count
FROM clinics LEFT JOIN workers ON workplace_id = facility_id
GROUP BY ALL
