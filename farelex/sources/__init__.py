"""Readers for trips, texts and word lists, and storage for results."""
