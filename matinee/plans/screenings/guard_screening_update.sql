WITH days AS (
    -- include plans/screenings/_day_counts.sql
), requests AS (
    SELECT DISTINCT seq, screening_id, cinema_id, screening_date,
           coalesce(screenings, 0) AS day_count,
           CASE WHEN screening_date IS NULL THEN 'undated'
                WHEN EXISTS (
                    FROM screening s
                    WHERE s.screening_id = c.screening_id AND s.cinema_id = c.cinema_id
                      AND s.screening_date = c.screening_date
                ) THEN 'same_day'
                ELSE 'arrival' END AS request_kind
    FROM screening_change c LEFT JOIN days USING (cinema_id, screening_date)
    WHERE op IN ('insert', 'update')
)
SELECT seq, screening_id, request_kind, day_count,
       CASE request_kind WHEN 'undated' THEN true WHEN 'same_day' THEN day_count < 10
            ELSE day_count + row_number() OVER target <= 10 END AS accepted
FROM requests
WINDOW target AS (PARTITION BY cinema_id, screening_date, request_kind ORDER BY seq)
