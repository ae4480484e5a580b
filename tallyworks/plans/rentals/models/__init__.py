"""Machine learning models trained on the rental tables."""
