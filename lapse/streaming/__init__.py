"""Structured Streaming versions of the sweep rules and the guard key set.

Every stream reads a table folder as a file source with the table's declared
schema and keeps its progress in a checkpoint folder, so a restarted query
resumes where it stopped. Results go to file sinks, whose commit log makes each
row visible exactly once, or to a stored table upserted batch by batch.
"""
