"""Structured Streaming over the transfer feed."""
