"""Rules and algorithms for detecting money laundering patterns in the transfer history."""
