SELECT facility_id, animal_count, crop, count(resident_id) AS worker_count
FROM farms LEFT JOIN workers ON workplace_id = facility_id
GROUP BY ALL
