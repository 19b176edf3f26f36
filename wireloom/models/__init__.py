"""Feature engineering and machine learning models."""
