"""Column expressions for text cleaning, stop word filtering and scoring."""
