"""Readers and writers for journals, register CSV files, staged rows and stored tables."""
