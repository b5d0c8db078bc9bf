"""General-purpose DataFrame operators that stay distributed on large and skewed inputs."""
