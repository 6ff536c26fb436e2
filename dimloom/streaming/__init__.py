"""Structured Streaming versions of the loads and reports.

Every job takes a streaming DataFrame (any source: files landing in a
folder, Kafka, ...) and a checkpoint location, and returns the started
``StreamingQuery``.  Progress lives in the checkpoint, so a restarted query
resumes where it stopped.  Writes made inside ``foreachBatch`` are keyed by
the micro-batch id: a batch replayed after a failure replaces its own
output instead of adding to it.
"""
