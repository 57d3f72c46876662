"""Accounting reports on each source's current ledger."""
