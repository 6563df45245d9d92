"""postflow: Spark-native analytics for microblog post streams.

The package traces repost cascades into hourly series, summarises those
series as line segments, profiles each post's audience, counts words over
time, flags bursting keywords and extracts topics from word co-occurrence
graphs.  Every job is a DataFrame plan; the streaming jobs reuse the batch
operators inside Structured Streaming micro-batches.
"""

from postflow.session import build_session, checkpoint_root, scratch_path

__all__ = ["build_session", "checkpoint_root", "scratch_path"]
