"""Actor jobs: workload, similarity search and co-star network analysis."""
