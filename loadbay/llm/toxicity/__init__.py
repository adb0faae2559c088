"""Detect toxic passages and documents using maximal-scoring segments of learned log-odds."""
