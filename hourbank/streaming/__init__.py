"""Structured Streaming consumers of the ledger-leg feed."""
