"""Readers for the input tables and for source databases."""
