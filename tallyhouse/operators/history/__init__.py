"""Change history across ledger versions, and posting lineage and provenance."""
