"""Sessions, shared folders and scratch tables."""
