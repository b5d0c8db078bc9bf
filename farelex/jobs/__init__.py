"""End-to-end batch jobs that read input paths or tables and produce reports and persisted tables."""
