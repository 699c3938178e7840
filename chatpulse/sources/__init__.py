"""Readers and writers: stored tables, broker records and topic folders."""
