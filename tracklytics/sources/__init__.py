"""Readers and writers: topics, the event store, the job dimension and the fact table."""
