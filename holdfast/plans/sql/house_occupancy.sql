SELECT house_no, capacity, count(resident_id) AS occupancy
FROM houses LEFT JOIN residents USING (house_no)
GROUP BY facility_id, house_no, capacity
