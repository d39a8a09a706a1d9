SELECT resident_id, age, health, house_no
FROM residents SEMI JOIN houses USING (house_no)
