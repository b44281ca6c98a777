WITH deciding AS (
    SELECT * FROM screening_change
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY seq DESC) = 1
)
SELECT DISTINCT *, NULL::BIGINT AS last_seq
FROM screening
WHERE screening_id NOT IN (SELECT screening_id FROM deciding)
UNION ALL
SELECT screening_id, film_id, cinema_id, screening_date, seq FROM deciding WHERE op <> 'delete'
