"""Machine learning jobs for film budgets, film popularity and dish recommendations."""
