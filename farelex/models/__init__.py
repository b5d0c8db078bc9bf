"""Models trained on trip and text data."""
