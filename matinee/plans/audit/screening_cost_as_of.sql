SELECT s.screening_id, s.film_id, s.screening_date,
       CASE WHEN c.seq IS NULL THEN f.cost WHEN c.op <> 'delete' THEN c.cost END AS cost,
       c.seq AS source_seq
FROM screening s
LEFT JOIN film f ON f.film_id = s.film_id
LEFT JOIN (SELECT * FROM film_change WHERE op IN ('insert', 'update', 'delete')) c
       ON c.film_id = s.film_id AND c.changed_at < s.screening_date::TIMESTAMP
WHERE s.film_id IS NOT NULL AND s.screening_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.screening_id ORDER BY c.changed_at DESC, c.seq DESC) = 1
