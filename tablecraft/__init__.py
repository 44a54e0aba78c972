"""tablecraft: checked ingestion, consolidation, profiling, event and time-series analytics,
rectangle scoring and feature screening, written as plain functions over Spark DataFrames.

Every public function takes DataFrames (or a SparkSession and paths) and returns lazy
DataFrames, so Catalyst plans the whole job and the caller decides what to materialise.
"""

__all__ = ["session"]
