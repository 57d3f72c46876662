"""Approximate queries using sketches whose size is independent of the number of postings."""
