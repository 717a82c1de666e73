"""Streaming jobs over arriving ledger rows."""
