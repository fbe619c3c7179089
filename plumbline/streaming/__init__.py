"""Structured Streaming jobs that update results as exports arrive.

Each job takes a streaming DataFrame (see `sources.tables.FolderSource.stream`) and a location for
its checkpoint and tables. Restarting with the same location resumes without data loss or
duplicates. No job uses a watermark, because files can arrive weeks late and must still be included.

Each micro-batch is reduced before any join, and the other tables are reloaded per batch. Rows are
buffered until their file and project have arrived. State is stored using `sinks.deltas`.
"""
