"""Structured Streaming jobs that update tables incrementally.

Records can arrive months late and must not be dropped, so no job uses a watermark. Per-company
state is kept in Spark's state store. Per-event state is kept in Parquet, partitioned by month so
that each micro-batch reads only the affected partitions.
"""
