"""Readers and writers for tables, rule tables, landing folders, exports and versioned tables."""
