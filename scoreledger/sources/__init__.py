"""Readers for the ledger tables and for caller-supplied queries."""
