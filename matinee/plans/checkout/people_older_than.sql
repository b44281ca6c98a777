SELECT person_id, person_name, (2018 - year(birth_date))::INT AS age
FROM person
WHERE gender = 'no' AND 2018 - year(birth_date) > 25
