"""Readers for capture data and the stored book."""
