"""Continuous versions of the jobs on Structured Streaming.

Each streaming job takes a streaming DataFrame of the same columns as its
batch table (from a file stream, a Kafka topic, ...), sets its own
watermark, and writes to a sink with a checkpoint, so a stopped query
resumes where it left off without counting a row twice.  ``run_*``
functions replay a table folder as a file stream until everything present
has been read, and return the result table.
"""
