"""Incrementally update tables from incoming files with Structured Streaming.

Late data is always accepted, so no watermark could ever expire state. State is therefore kept in
date-partitioned tables rather than in a state store that would grow without bound. Each load reads
only the partitions that it can affect.
"""

from touchmark.streaming.runner import Pace, follow

__all__ = ["Pace", "follow"]
