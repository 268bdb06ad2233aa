"""Structured Streaming jobs that incrementally update tables as files arrive.

API responses can arrive days late and harvests include comments that are years old, so no job uses
a watermark or drops late data. Final results do not depend on arrival order or micro-batch size.

State that a job must look up by more than one key is kept in tables in its store and committed
atomically with its output. Each micro-batch reads only the state partitions that it touches and
shuffles only the rows that it looks up, regardless of table size.
"""
