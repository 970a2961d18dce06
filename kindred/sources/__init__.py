"""Readers for the raw exports and the stored corpus tables."""
