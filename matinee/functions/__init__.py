"""Column expressions that standardize how money, dates and names are computed and compared."""
