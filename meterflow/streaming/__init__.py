"""Streaming jobs.

Each job processes the files added to its input tables since its last run, updates a table in its ``output_dir`` after
every micro-batch, stops once all available input is processed, and returns that table. Rerunning with the same
``output_dir`` resumes from where the previous run stopped.

Readings can arrive months late and must never be dropped, so the jobs use no watermarks. Small running aggregates are
kept in Spark's disk-backed state store. State that would be as large as the readings, or that needs range lookups, is
kept in partitioned tables, and each batch reads only the partitions it affects.
"""
