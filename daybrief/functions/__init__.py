"""Column expression helpers for dates, numbers, category labels and text templates."""
