"""Structured Streaming jobs: encoding, scoring and counting as data arrives.

Every job reads a file-source stream (new Parquet files landing in a folder),
keeps its progress in a checkpoint folder, and writes through ``foreachBatch``
into one sub-folder per micro-batch id. A batch replayed after a failure
overwrites its own folder, so a restart neither loses nor doubles rows.
"""
