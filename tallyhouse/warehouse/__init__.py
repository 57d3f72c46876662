"""Warehouse write operations: create, load, refresh and prune."""
