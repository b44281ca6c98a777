"""Data quality jobs: constraint checks, validated loads, name resolution and type conversion."""
