"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and an output folder, which also holds its
checkpoint, and returns the running query. Without `every`, the query processes the available data and
stops; with a trigger interval such as "5 minutes", it keeps running. Restarting it on the same folder
resumes it with no data loss or double counting. The matching `read_*` function returns the result.

Device clocks can be off by weeks and late data must be counted, so no job sets a watermark. State is
kept on disk, in RocksDB or in Parquet, with a bounded size per key.

Each `*_SQL` constant is a DuckDB query giving a job's expected output once a whole table has been streamed.
"""
