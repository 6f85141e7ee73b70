"""Readers for source tables and raw files, and storage for results."""
