SELECT person_id, call_id, username, phone,
       person_id IN (SELECT person_id FROM person) AS known_person
FROM routine_call
WHERE call_type = 'checkout' AND person_id IS NOT NULL
  AND person_id NOT IN (SELECT person_id FROM person WHERE is_client)
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY call_id) = 1
