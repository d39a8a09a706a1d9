SELECT resident_id, age, kind AS workplace_kind
FROM workers
JOIN residents USING (resident_id)
JOIN facilities ON facility_id = workplace_id
