"""Machine learning models trained on the gold fact tables."""
