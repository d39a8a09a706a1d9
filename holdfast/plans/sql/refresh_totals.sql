SELECT f.facility_id,
       CASE WHEN h.facility_id IS NOT NULL THEN
           (SELECT count(*) FROM residents r WHERE r.house_no = h.house_no) END AS resident_count,
       CASE WHEN coalesce(a.facility_id, c.facility_id) IS NOT NULL THEN
           (SELECT count(*) FROM workers WHERE workplace_id = f.facility_id) END AS worker_count,
       CASE WHEN c.facility_id IS NOT NULL THEN
           (SELECT count(*) FROM medicines WHERE clinic_id = f.facility_id) END AS medicine_count,
       CASE WHEN w.facility_id IS NOT NULL THEN
           (SELECT count(*) FROM weapons WHERE warehouse_id = f.facility_id) END AS weapon_count,
       CASE WHEN w.facility_id IS NOT NULL THEN
           (SELECT coalesce(sum(weight_kg), 0) FROM foods WHERE warehouse_id = f.facility_id)
       END::DECIMAL(20, 3) AS food_kg
FROM facilities f
LEFT JOIN houses h USING (facility_id)
LEFT JOIN farms a USING (facility_id)
LEFT JOIN clinics c USING (facility_id)
LEFT JOIN warehouses w USING (facility_id)
