"""Restartable streaming jobs over files that keep arriving.

Every job runs with an ``availableNow`` trigger by default: it processes
all files present, in bounded micro-batches, then stops, and a later start
from the same checkpoint picks up only new files.  Output goes to Spark's
file sink, whose commit log makes each file count exactly once across
stops and restarts, or to a key-wise merge that is safe to replay.
"""

from lakeloom.streaming.extract import stream_extract
from lakeloom.streaming.upsert import stream_upsert

__all__ = ["stream_extract", "stream_upsert"]
