WITH days AS (
    -- include plans/screenings/_day_counts.sql
), requests AS (
    SELECT DISTINCT seq, screening_id FROM screening_change WHERE op = 'delete'
), wanted AS (
    SELECT screening_id, screening_date, min(seq) AS first_seq,
           row_number() OVER (PARTITION BY cinema_id, screening_date ORDER BY min(seq))
               < screenings AS leaves_one
    FROM requests
    JOIN screening USING (screening_id)
    LEFT JOIN days USING (cinema_id, screening_date)
    GROUP BY screening_id, cinema_id, screening_date, screenings
)
SELECT seq, screening_id,
       CASE WHEN first_seq IS NULL OR (leaves_one AND seq > first_seq) THEN 'not_found'
            WHEN screening_date IS NULL THEN 'no_date'
            WHEN NOT leaves_one THEN 'last_of_day'
            ELSE 'deleted' END AS outcome
FROM requests LEFT JOIN wanted USING (screening_id)
