"""Structured Streaming jobs over the rating and score logs and credit applications.

The log jobs read their log as a file stream, add every micro-batch to an ``EventStore``
inside ``foreachBatch`` and keep their progress in a checkpoint folder. The store's tables are made
after the last batch of a run. Adding a micro-batch again changes nothing, so a restart that replays the last batch neither loses nor
double-counts rows, and late rows simply land in a later batch.
"""
