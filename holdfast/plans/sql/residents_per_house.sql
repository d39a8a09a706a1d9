SELECT house_no, count(resident_id) AS total_residents
FROM houses LEFT JOIN residents USING (house_no)
GROUP BY facility_id, house_no
