"""Readers and writers: raw tables, archive collections and committed job state."""
