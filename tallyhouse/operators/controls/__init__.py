"""Warehouse integrity checks and bookkeeping controls."""
