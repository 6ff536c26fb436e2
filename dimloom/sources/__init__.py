"""Readers and writers: stored tables, landed CSV lines and versioned tables."""
