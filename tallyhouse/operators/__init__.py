"""Read-only jobs over the ledgers, grouped by subject area.

In each package, the modules define DataFrame transformations, and ``queries`` binds them
to the tables at a storage location.
"""
