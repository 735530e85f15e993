"""Readers and writers of raw tables, response pages and the JSON lake."""
