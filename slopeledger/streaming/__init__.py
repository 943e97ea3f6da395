"""Structured Streaming jobs over the point-of-sale (POS) feed.

Each module has three functions: ``start`` runs the job on any stream with the ``desk_feed``
schema, ``read`` returns its current result, and ``stream_*`` replays a stored feed through both.
A job stores its checkpoint and results in its output directory, and resumes from there.

No job sets a watermark, because duplicates and returns may arrive months late and must still be
handled correctly. State therefore grows with the feed, and is kept on disk in RocksDB.
"""
