"""Readers and writers: files, databases, the product service and stored tables."""
