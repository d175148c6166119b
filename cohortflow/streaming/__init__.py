"""Structured Streaming jobs: the incremental versions of the batch jobs.

Each job reads a table's arriving Parquet files with its declared schema, keeps
its running state in Spark's checkpointed state store or in written tables,
and writes through sinks that make a restarted or replayed micro-batch land
exactly once. Once every row has arrived, each job's output equals its batch
counterpart.
"""
