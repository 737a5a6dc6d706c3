"""Batch jobs that build and maintain the event store, the job dimension and the hourly facts."""
