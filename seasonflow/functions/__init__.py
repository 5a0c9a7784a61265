"""Column -> Column functions used by the operators and jobs."""
