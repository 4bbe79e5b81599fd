"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts."""

from hantally.streaming.counts import (
    DailyCounts,
    FolderTopWords,
    LiveDictionaryCounts,
    PartialCountTotals,
    WordCounts,
)
from hantally.streaming.job import StreamJob, stream_table, stream_text_files
from hantally.streaming.registers import FirstSeenWords, WatchEpisodes

__all__ = [
    "DailyCounts",
    "FirstSeenWords",
    "FolderTopWords",
    "LiveDictionaryCounts",
    "PartialCountTotals",
    "StreamJob",
    "WatchEpisodes",
    "WordCounts",
    "stream_table",
    "stream_text_files",
]
