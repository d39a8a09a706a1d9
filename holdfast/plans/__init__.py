"""Batch jobs. Each takes a session and a data folder and returns its result as a DataFrame.

Jobs that write tables also take `output_dir`, where they commit one new version. It defaults to
a new folder under `spark.checkpoint.dir`. Rows that fail validation go to a `quarantine` table.
In `strict` mode, the first invalid row fails the job instead and nothing is committed.
"""
