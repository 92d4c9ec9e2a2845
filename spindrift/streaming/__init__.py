"""Structured Streaming jobs that keep warehouse tables up to date.

A correction can arrive years after its observation, beyond any practical watermark. These jobs
therefore keep their state in partitioned tables instead of the state store. Each micro-batch reads
and rewrites only the affected partitions, and late data is never dropped.
"""
