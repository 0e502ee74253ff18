"""Live tables, updated incrementally with Structured Streaming.

Reports can arrive weeks late and must still be processed, so state can never be evicted by a
watermark. It is therefore kept in partitioned tables instead of the state store, where it would
grow unbounded. Each micro-batch reads and overwrites only the affected partitions.
"""
