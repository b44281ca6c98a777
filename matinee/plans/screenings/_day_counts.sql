SELECT cinema_id, screening_date, count(DISTINCT screening_id) AS screenings
FROM screening
WHERE screening_date IS NOT NULL
GROUP BY cinema_id, screening_date
