"""Cross-source consolidation: combined totals, transfers between sources and ledger overlap."""
