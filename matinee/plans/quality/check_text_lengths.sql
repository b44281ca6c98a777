WITH texts(field_name, row_id, person_id, content, max_length) AS (
    SELECT 'title', film_id, NULL::VARCHAR, title, 50 FROM film
    UNION ALL SELECT 'actor_name', actor_id, NULL, actor_name, 50 FROM actor
    UNION ALL SELECT kind || '_name', entry_id, NULL, entry_name, 50 FROM lookup_entry
              WHERE kind IN ('genre', 'restaurant')
    UNION ALL SELECT kind || '_name', entry_id, NULL, entry_name, 30 FROM lookup_entry
              WHERE kind IN ('studio', 'drink')
    UNION ALL SELECT 'description', entry_id, NULL, description, 300 FROM lookup_entry
              WHERE kind = 'drink'
    UNION ALL SELECT 'person_id', NULL, person_id, person_id, 15 FROM person
    UNION ALL SELECT 'gender', NULL, person_id, gender, 5 FROM person
    UNION ALL SELECT 'username', NULL, person_id, username, 50 FROM person
    UNION ALL SELECT 'password', NULL, person_id, password, 50 FROM person
    UNION ALL SELECT 'phone', NULL, person_id, phone, 12 FROM person
)
SELECT field_name, row_id, person_id, length(content)::INT AS text_length, max_length
FROM texts
WHERE length(content) > max_length
