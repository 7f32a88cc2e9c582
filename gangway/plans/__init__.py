"""Runnable batch jobs: each reads tables from `input_dir` and returns a DataFrame.

Jobs that also write tables take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Rerunning a job on the same directories is always safe.
"""
