"""Streaming jobs that incrementally update tables as files arrive in the input directories.

Rows can arrive arbitrarily late, so watermarks cannot be used to evict state. The history needed
for late data is stored in partitioned tables instead, and each micro-batch reads and rewrites only
the affected partitions. Every write uses the batch ID as an idempotency key, so a batch replayed
after a failure skips the writes that it has already committed.
"""
