"""Machine learning models trained on the line tables."""
