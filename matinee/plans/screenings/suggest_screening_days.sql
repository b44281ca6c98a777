WITH stored AS (
    -- include plans/screenings/_day_counts.sql
), verdicts AS (
    -- include plans/screenings/guard_screening_update.sql
), arrivals AS (
    SELECT DISTINCT seq, c.screening_id, cinema_id, screening_date, accepted
    FROM verdicts JOIN screening_change c USING (seq)
    WHERE request_kind = 'arrival'
), full_days AS (
    SELECT cinema_id, screening_date AS day
    FROM (FROM stored UNION ALL SELECT cinema_id, screening_date, 1 FROM arrivals WHERE accepted)
    GROUP BY cinema_id, screening_date
    HAVING sum(screenings) >= 10
), free_days AS (
    SELECT cinema_id, day + 1 AS day FROM full_days EXCEPT FROM full_days
)
SELECT seq, screening_id, cinema_id, screening_date, min(day) AS suggested_date
FROM arrivals JOIN free_days USING (cinema_id)
WHERE NOT accepted AND day > screening_date
GROUP BY seq, screening_id, cinema_id, screening_date
