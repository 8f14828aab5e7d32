"""Structured Streaming jobs that update tables incrementally as orders, lines and scores arrive.

Each `track_*` function takes any streaming DataFrame and returns a writer with its checkpoint and
sink configured; the caller sets a trigger and starts it. Jobs that take (spark, data_dir) backfill
the same streams from stored tables. Results must not depend on how late a row arrives, so no stream
has a watermark, and state grows with the number of distinct keys.
"""
