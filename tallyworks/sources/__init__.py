"""Readers and writers for input tables, stored tables, files, databases and the sales service."""
