"""Structured Streaming jobs that update tables incrementally.

Each job processes the data that has arrived since its last run with the same ``work_dir``, then
stops. No job uses a watermark, because complaints reported years late must still be counted.
"""

from tractwise.streaming.complaints import (
    stream_borough_year_complaints,
    stream_latest_complaints,
)
from tractwise.streaming.evictions import stream_tract_year_evictions

__all__ = [
    "stream_borough_year_complaints",
    "stream_latest_complaints",
    "stream_tract_year_evictions",
]
