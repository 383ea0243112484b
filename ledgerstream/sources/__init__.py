"""Readers and writers: stored tables, message logs, text files."""
