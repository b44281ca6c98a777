"""Film table jobs: cost reports, lookups, ratings, cost increases, registration and merges."""
