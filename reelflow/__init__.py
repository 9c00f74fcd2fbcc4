"""reelflow: a Spark-native ELT engine for video-channel metadata.

Landed API responses, channel snapshots and raw video records are read as
DataFrames, standardized with built-in column expressions, merged into a
staging table, a type-1 current-state table and a type-2 history table, and
checked for quality.  Archive, extraction and API-quota statistics are plain
aggregations and windows.  Streaming variants run the same merges per
micro-batch with checkpointed progress.
"""

__version__ = "0.1.0"
