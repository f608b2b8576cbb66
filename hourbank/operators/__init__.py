"""DataFrame operators over the ledger extracts."""
