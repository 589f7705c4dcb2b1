"""Readers and writers: the raw feed, the event table, dictionaries and code tables."""
