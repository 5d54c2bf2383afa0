"""Keeping bounce detection and ledger totals current as source rows arrive."""
