"""Limits for film registration."""

# Film count threshold per studio and genre, used by the quota rules.
QUOTA = 50

# Films released in this year or later count as recent.
RECENT_SINCE = 2017

# An actor is eligible for another film while below both limits.
ACTOR_FILM_LIMIT = 20
ACTOR_LOAD_LIMIT = 5_000_000

# Number of alternatives to suggest when the requested actor is at capacity.
SUGGESTION_COUNT = 3
