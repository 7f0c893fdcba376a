"""Readers for input tables and CSV files, and storage for output tables and models."""
