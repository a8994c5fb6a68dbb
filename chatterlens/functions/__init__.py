"""Column-level functions: text cleaning, sentiment, time and rounding."""
