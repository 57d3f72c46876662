"""Tallyhouse: a versioned data warehouse for double-entry ledgers, built on Spark DataFrames."""

__version__ = "0.1.0"
