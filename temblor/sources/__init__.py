"""Readers and writers of the feed, log, lake, archive and serving tables."""
