"""Readers for the landed tables and the raw CSV feeds."""
