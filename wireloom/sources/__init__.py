"""Readers for text files, the message feed and the tables in a data directory."""
