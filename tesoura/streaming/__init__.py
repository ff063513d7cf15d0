"""Structured Streaming loads: raw sales, facts, the ledger and daily revenue."""
