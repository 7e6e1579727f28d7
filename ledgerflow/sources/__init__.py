"""Readers and writers: project tables, CSV folders, topics, landing zone, curated table."""
