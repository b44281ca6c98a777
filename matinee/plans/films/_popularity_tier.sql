CASE WHEN screenings <= 2 THEN 1 WHEN screenings = 3 THEN 2 WHEN screenings <= 5 THEN 3
     WHEN screenings = 6 THEN 4 ELSE 5 END
