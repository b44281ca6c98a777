SELECT DISTINCT call_id,
       CASE WHEN regexp_full_match(birth_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND birth_text >= '0001' THEN try_cast(birth_text AS DATE) END AS birth_date,
       birth_text IS NOT NULL AND birth_date IS NULL AS bad_birth,
       called_at::DATE AS call_date,
       (call_date - birth_date)::INT AS age_days,
       cost::VARCHAR AS cost_text,
       CASE WHEN release_year BETWEEN 0 AND 9999
            THEN (DATE '1900-01-01' + release_year)::TIMESTAMP END AS year_as_time
FROM routine_call
WHERE call_type = 'register_film'
