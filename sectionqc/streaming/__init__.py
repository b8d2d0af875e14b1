"""Structured Streaming jobs that process input tables incrementally.

Each job processes new data, updates durable tables under ``out_dir`` and returns their contents.
Rerunning with the same ``out_dir`` resumes from the checkpoint. Records may arrive months late and
must not be dropped, so no watermarks are used; state is stored off-heap in RocksDB.
"""
