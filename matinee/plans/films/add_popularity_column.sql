SELECT film_id, title, cost, release_year, studio_id, genre_id, 0 AS popularity FROM film
