WITH days AS (
    -- include plans/screenings/_day_counts.sql
)
SELECT cinema_id, screening_date AS from_date, screening_date AS to_date,
       'overfull' AS problem, screenings
FROM days
WHERE screenings > 10
UNION ALL
SELECT cinema_id, screening_date + 1, lead(screening_date) OVER cinema - 1, 'empty', 0
FROM days
WINDOW cinema AS (PARTITION BY cinema_id ORDER BY screening_date)
QUALIFY lead(screening_date) OVER cinema > screening_date + 1
