"""End-to-end jobs and ready-made reports over a folder of ledger tables."""
