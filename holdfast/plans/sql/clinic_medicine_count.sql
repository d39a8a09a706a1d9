SELECT facility_id, count(medicine_id) AS medicine_count
FROM clinics LEFT JOIN medicines ON clinic_id = facility_id
GROUP BY ALL
