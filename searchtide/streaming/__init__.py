"""Structured Streaming jobs that keep tables up to date as source files land.

Rows arrive up to a month late and none may be dropped, so no job sets a watermark. State is
retained indefinitely, in Spark's state store or in date-partitioned tables in the target.
"""
