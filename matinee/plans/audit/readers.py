"""Row image consumers. Jobs that do the same work share a consumer to avoid reprocessing."""

# Logs updates in film_image, rates inserted films and nulls film_id in deleted films' log rows.
AUDIT_CONSUMER = "auditor"

# Rates films that have a screening added or removed in screening_image.
RATING_CONSUMER = "rater"

# Keeps screening_count in sync with screening_image.
COUNT_CONSUMER = "counter"
