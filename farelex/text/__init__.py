"""Text transformations: tokenization, lemmatization, category tagging and word frequencies."""
