"""Structured Streaming versions of the loads.

Each job reads a landing folder of Parquet files with the declared schema,
keeps its progress in a checkpoint folder and merges every micro-batch into
its target inside ``foreachBatch``.  Every merge is idempotent for its batch,
so a batch that is replayed after a stop writes the same result again.
"""
